"""Structured Streaming jobs that incrementally update tables from topics.

Each job checkpoints under `_progress` in the lake, resumes from there on restart, and produces the same table
regardless of micro-batch boundaries. With a trigger interval of `None` it processes all available data and stops;
with an interval such as `"1 minute"` it keeps running.
"""
