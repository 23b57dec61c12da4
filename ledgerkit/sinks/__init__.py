"""Sinks for overwriting tables, merging into tables and writing one file per company."""
