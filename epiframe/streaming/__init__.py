"""Incremental versions of the note log, the daily increments and the row counts.

Each stream reads its table with Structured Streaming and checkpoints its
progress, so a restart resumes after the last committed batch.  Batch
writes are idempotent (keyed by batch or by row id), so a batch replayed
after a failure changes nothing it already wrote.
"""
