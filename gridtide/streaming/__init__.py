"""Structured Streaming jobs that incrementally update stored tables.

A period can be revised weeks later, so no watermark could bound Spark's state store without dropping rows.
State is therefore kept in the stored table itself, and each micro-batch runs the batch operators on the affected
partitions. Every write records its batch ID, so retrying a batch after a restart is idempotent.
"""
