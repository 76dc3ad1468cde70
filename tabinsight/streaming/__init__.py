"""Structured Streaming jobs that incrementally update stored results using the same logic as the batch jobs."""
