"""Operators that turn raw pages, documents and conversations into training data for language models.

Nothing else in the library depends on this subpackage. Document tables have an integer ``doc_id`` column and a
``text`` column. Operators that add columns overwrite any with the same name and preserve the rest.
"""
