"""Runnable jobs: each takes a SparkSession and the folder holding the captured tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write (snapshots, registry, copies, streams, the daily findings) put their
tables in a new folder below the session's checkpoint folder and return what they wrote.
"""
