"""Structured Streaming jobs that update tables incrementally as files arrive.

Plays arrive days late and duplicates arrive months apart, so no watermark could evict state without
losing data. State is kept in Parquet tables instead of the state store and is committed atomically
with the results. Every merge is idempotent based on row content: replaying a batch changes nothing,
even if the stream's checkpoint was lost.
"""
