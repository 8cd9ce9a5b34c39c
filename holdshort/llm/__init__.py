"""Operators that turn a raw text corpus into training data for language models.

They build on the library's general helpers, and nothing else in the library depends on them.
"""
