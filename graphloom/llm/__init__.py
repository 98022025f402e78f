"""Preparing text corpora for language-model training: each module holds one operator.

Operators take a table of documents (``doc_id``, ``text`` and any other columns) and return a table.
Nothing outside this package imports it.
"""
