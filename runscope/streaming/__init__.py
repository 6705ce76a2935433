"""Structured Streaming jobs over the run status change log and catalog change batches.

Each job reads its table as a file stream, keeps its state in Spark's state store or in the tables it
writes (each micro-batch to a part of its own, so a restart from the streaming checkpoint
neither loses nor repeats a batch), and can run continuously or,
with ``available_now``, drain what has arrived and stop.
"""
