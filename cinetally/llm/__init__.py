"""Operators that turn a text corpus into training data for language models.

They use the library's general helpers, and nothing else in the library depends on them.
"""
