"""Structured Streaming versions of the incremental jobs.

Each job watches a folder for new Parquet files of a table, keeps its
progress in a checkpoint under the session's work folder (keyed by the
watched folder, so a rerun resumes where the last run stopped), and writes
results through epoch-keyed sinks: a replayed micro-batch writes another
attempt of its epoch, and readers keep one completed attempt of each.
"""
