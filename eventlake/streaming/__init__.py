"""Structured Streaming jobs whose results do not depend on micro-batch boundaries or restarts.

Archived events can arrive days late and must not be dropped, so no job uses a watermark. State
keyed by hour, repository or pull request is kept in Spark's state store (``aggregates``).
Per-event state would never be evicted from that store, so it is kept in Parquet partitioned by
event time, and each micro-batch reads only the partitions it affects (``history``).
"""
