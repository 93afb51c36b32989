"""Structured Streaming jobs that keep the lake up to date as rows arrive.

Every job has a `start_...` function that takes any streaming DataFrame, and an entry point that
replays a stored table through it. Results are independent of arrival order, micro-batch size and
restarts. This rules out watermarks, which drop rows depending on when they arrive. Where lateness
matters, it is determined from the row's own timestamps.
"""
