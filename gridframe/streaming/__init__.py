"""Structured Streaming jobs that incrementally update stored tables.

Rows may be duplicated or arrive arbitrarily late, and each must be counted exactly once, so no job
uses a watermark. The jobs also avoid streaming `dropDuplicates`, which would send all duplicates of
a row to one task; partial aggregation deduplicates them before the shuffle instead. State is kept
in RocksDB and in the stored tables, so it is bounded by disk rather than memory.
"""
