"""Micro-batch jobs on Structured Streaming.

These jobs accept arbitrarily late data, so they use no watermark. State lives in their output
tables, so nothing accumulates in Spark's state store. Writes are idempotent: a micro-batch replayed
after a failure writes the same rows to the same location, giving exactly-once semantics.
"""
