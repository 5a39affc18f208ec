"""Operators that turn a raw text corpus into training data for language models.

They require only a documents table with `doc_id` and `text` columns. IDs may be null or duplicated,
and null text is treated as empty. Each operator's docstring describes how it handles such rows.
Nothing else in the library imports this package.
"""
