"""Structured Streaming jobs: landing CSV files, incremental loads and merges, streaming alerts.

Every query runs with ``trigger(availableNow=True)`` and a checkpoint, so a scheduled
run consumes exactly the input that arrived since the last run, a rerun with nothing
new does nothing, and a restart after a failure resumes from the checkpoint.
"""
