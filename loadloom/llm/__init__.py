"""Operators that turn web pages, documents and conversations into training data for language models.

They take DataFrames with conventional column names: ``doc_id`` and ``text`` for documents, ``url`` and ``html`` for
pages. Columns added by an operator replace input columns of the same name; all others pass through.
Nothing else in the library depends on this package.
"""
