"""Report rendering: chart geometry, HTML pages, A4 pages and spreadsheet rows, all built as DataFrames."""
