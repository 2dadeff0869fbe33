"""Streaming jobs that incrementally update tables as records arrive.

Rows can arrive weeks late and must still be counted, so no watermark could finalize a day and
Spark's state store would grow without bound. These jobs keep their state and results in
date-partitioned tables instead, and each micro-batch reads and writes only affected partitions.
"""
