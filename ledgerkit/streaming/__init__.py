"""Structured Streaming jobs that incrementally update output tables.

Each job takes a streaming DataFrame and an output folder, and returns the started query. If `every` is set to a
trigger interval such as `"1 minute"`, the query keeps running; otherwise it processes the available data and stops.
Checkpoints are stored in the output folder, so restarting a job on the same folder resumes it. No watermarks are
used: accounting corrections can arrive long after month end, so late data is never dropped.
"""
