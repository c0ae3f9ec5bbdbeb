"""Operators that turn a raw text corpus into training data for language models.

They accept any DataFrame with an integer ``doc_id`` and a string ``text``. Filters pass all other
columns through, regardless of name, and reports ignore them. Nothing else in the library depends
on this package.
"""
