"""Reusable helpers: column expressions based on Spark built-in functions, and Arrow conversions."""
