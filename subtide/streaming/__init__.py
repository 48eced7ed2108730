"""Tables maintained incrementally with Structured Streaming.

Events can arrive months late and duplicates can arrive after any delay, so no query uses a
watermark. Late data is never dropped, and state is retained indefinitely in RocksDB.
"""
