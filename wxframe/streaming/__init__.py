"""Structured Streaming versions of the ingest, catalogue and heat-alert jobs.

Each job takes a streaming DataFrame, a sink folder and a checkpoint folder
(both on shared storage) and returns the running ``StreamingQuery``; a
companion ``read_*`` function returns the current result table.  Restarting
a query with the same checkpoint folder resumes it without losing or
double-counting input.
"""
