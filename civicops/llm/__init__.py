"""Operators that turn raw text and web pages into training data for language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
binds them to stored tables.
"""
