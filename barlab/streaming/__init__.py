"""Streaming jobs that update tables incrementally as data arrives.

No job sets a watermark: late rows are treated as corrections, so the final tables are independent of
arrival order, batch boundaries and restarts. The exception is a long-running job without an
``as_of`` date, which drops rows that are future-dated on arrival.
"""
