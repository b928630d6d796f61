"""Structured Streaming and batch-incremental versions of the jobs.

Streams keep their state in Spark's state store under a checkpoint folder
and write results per micro-batch so that a restart from the checkpoint
neither loses nor double-counts rows.
"""
