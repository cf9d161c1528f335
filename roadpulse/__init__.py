"""roadpulse: Spark jobs for an expressway traffic feed.

Cleans raw camera polls, merges cameras into one snapshot per road segment,
batches snapshots by hour, reports volume and top segments and routes, and
answers "latest status" lookups for whole tables of requests. The same
DataFrame functions serve batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
