"""Structured Streaming versions of the ingest and the answers.

Every streaming job reads a file source, keeps its progress in a checkpoint
folder, and writes through ``foreachBatch`` into tables partitioned by
micro-batch: a batch replayed after a failure replaces its own partition, so a
stop and restart neither loses nor double-counts rows.
"""
