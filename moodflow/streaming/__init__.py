"""Structured Streaming jobs.

All jobs share one recovery model: a fixed checkpoint per query tracks the
source offsets, and every output or state table is written one partition
per micro-batch (``batch_id=N``), overwritten when batch N is replayed.
State for batch N is read only from batches before N, so a replay after a
crash takes exactly the same branch and writes the same rows.
"""
