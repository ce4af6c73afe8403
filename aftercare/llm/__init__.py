"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. Those that add columns
overwrite any of the same name and preserve the rest. Nothing else in the library depends on this package.
"""
