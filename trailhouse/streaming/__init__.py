"""Structured Streaming jobs.

No job sets a watermark, because tracking data can arrive days late and must still be counted. Aggregates and
deduplication digests are kept in Spark's RocksDB state store. Jobs that need earlier rows or previously seen
keys store them in day-partitioned tables and read back only the time range that a batch affects.
"""
