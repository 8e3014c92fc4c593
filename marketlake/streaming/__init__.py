"""Structured Streaming jobs that incrementally update tables as data arrives.

Rows may arrive days late and must not be dropped, so no watermark can be set and Spark's state
store would grow without bound. The jobs keep their state in date-partitioned tables instead. Each
micro-batch reads only the partitions it can affect, recomputes only its own listings, and writes
only changed rows, regardless of how long the stream has been running.
"""
