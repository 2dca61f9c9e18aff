"""Structured Streaming jobs that incrementally update stored tables.

Late data is always accepted, so there are no watermarks. State is kept per business key in Spark's
built-in aggregations, which partially aggregate before the shuffle, and each micro-batch writes
only the changed rows.
"""
