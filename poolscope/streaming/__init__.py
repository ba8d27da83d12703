"""Structured Streaming jobs over landed table files.

Sources are file streams (Parquet files landing in a folder).  Progress is
kept in each query's checkpoint folder, so a stopped job resumes after the
last committed batch.  Sinks are written from ``foreachBatch`` with
idempotent steps (anti joins against what is already stored, or merges into
a current table), so a batch replayed after a
failure adds nothing twice.
"""
