"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, so arbitrarily late events are still processed. Results are independent of
arrival order, micro-batch boundaries and restarts.
"""
