"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also take ``out_dir``, the warehouse root, and return the persisted data.
If ``out_dir`` is omitted, they use a temporary directory that exists until the application ends.
"""
