"""Structured Streaming jobs that keep stored tables up to date.

Input may arrive in any order and late data is never dropped, so there are no watermarks. Each job
produces the same table regardless of micro-batch boundaries or restarts.
"""
