"""Structured Streaming jobs that refresh results as bibliography updates, citation notices and votes arrive.

Duplicates and corrections can arrive arbitrarily late, so the jobs use no watermark: a watermark would
drop late rows and miss late duplicates. State is kept on disk, with one entry per ID.
"""
