"""Structured Streaming jobs: snapshot publishing, event ingestion and log monitoring.

Each job reads a folder of Parquet files as a stream, processes micro-batches with ``foreachBatch`` and keeps
its progress in a checkpoint folder, so a restart resumes after the last committed batch. Every batch write
is idempotent: a batch replayed after a failure changes nothing.
"""
