"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

None of them sets a watermark, because rows can arrive arbitrarily late and must not be dropped.
"""
