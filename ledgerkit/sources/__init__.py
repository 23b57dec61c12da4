"""Readers that load tables, workbooks and order lines into the library's schemas."""
