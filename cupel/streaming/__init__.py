"""Structured Streaming queries for the medallion layers and two monitors.

No query uses a watermark: events can arrive months late or with clock skew, and none may be
dropped. State that grows with event volume is kept in partitioned tables, not in the state store.
"""
