"""Structured Streaming versions of the error-log, backup and job feeds.

Sources are file streams of the captured tables; sinks are exactly-once: a Parquet file
sink for append-only outputs and a changelog table (one idempotent folder per
micro-batch) for outputs whose rows are updated as late data arrives.
"""
