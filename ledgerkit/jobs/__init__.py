"""Batch jobs that write tables and files from DataFrames. Each is safe to rerun, even after an interruption."""
