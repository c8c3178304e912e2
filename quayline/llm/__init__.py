"""Text corpus preparation for language model training.

The operators filter, deduplicate, mix and serialise a table of documents with ``doc_id`` and ``text`` columns.
Nothing else in the library depends on this package.
"""
