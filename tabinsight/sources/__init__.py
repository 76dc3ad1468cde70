"""Data sources and sinks: schemas, tables, uploaded files and output directories."""
