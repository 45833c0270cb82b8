"""Incremental jobs on Structured Streaming.

Each job reads a table as a file stream and applies every micro-batch with
``foreachBatch``: the batch is merged into stored tables with idempotent writes
(staged, then dynamic partition overwrite of the touched date partitions), and the
streaming checkpoint records which batches are committed. A batch replayed after a
crash rewrites the same partitions with the same rows, so a restart neither loses
nor repeats rows, whatever the batch sizes.
"""
