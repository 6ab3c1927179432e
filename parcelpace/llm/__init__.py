"""Preprocessing of raw text into training data for language models.

The operators take a documents table with ``doc_id``, ``text`` and any additional columns. Nothing
else in the library depends on this package.
"""
