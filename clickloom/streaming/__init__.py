"""Structured Streaming jobs that incrementally update stored tables.

Tracker data can arrive weeks late and must not be dropped, so no job uses a watermark. Jobs whose state is an
aggregate keep it in Spark's state store. Jobs whose state would grow with event volume keep it in
date-partitioned tables, and each micro-batch reads only the affected partitions.
"""
