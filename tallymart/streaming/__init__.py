"""Structured Streaming jobs that read Parquet files of raw invoice lines from a landing directory.

No job uses a watermark: late invoice lines are never dropped, so the results match the
batch tables regardless of arrival order, micro-batch boundaries and restarts.
"""
