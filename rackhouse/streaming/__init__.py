"""Structured Streaming forms of the recurring jobs.

Each job reads landed files as a stream, keeps its progress in a checkpoint
under the shared ``spark.checkpoint.dir`` folder, and writes exactly once:
either through Spark's file sink (its commit log skips replayed batches) or
through ``foreachBatch`` into a folder named by the batch id, which a
replayed batch overwrites instead of duplicating.
"""
