"""DataFrame-to-DataFrame transformations.

Operators are independent of storage paths. An operator that reuses an expensive intermediate result materializes
it in the session's scratch space, so calling it may eagerly trigger a Spark job.
"""
