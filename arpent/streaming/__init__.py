"""Structured Streaming jobs over the live line feed and the corrections feed.

Both feeds have at-least-once delivery and unbounded lateness, so no job sets a watermark: results
are independent of batch boundaries, arrival order and restarts. The trade-off is that the RocksDB
state grows with the feed, so start a new job for each year's feed.
"""
