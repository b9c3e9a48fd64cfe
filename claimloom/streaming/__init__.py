"""Structured Streaming jobs that update tables incrementally as files arrive.

Claims arrive up to two years late and corrections can affect any week, so no job sets a watermark.
Late data is never dropped, and results do not depend on the order or size of micro-batches.
"""
