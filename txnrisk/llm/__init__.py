"""Operators that turn raw text, pages and conversations into training data for language models.

Nothing else in the library imports this subpackage. Its built-in queries are in ``queries``.
"""
