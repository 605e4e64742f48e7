"""Structured Streaming jobs that update tables as statements, grades and ratings arrive.

Results are independent of micro-batch boundaries, arrival order and restarts. The feeds have
unbounded lateness, so no job uses a watermark: late rows are never dropped, and the deduplication
state retains one key per delivery.
"""
