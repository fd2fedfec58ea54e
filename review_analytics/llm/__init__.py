"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of texts; ``jobs`` runs them on a
folder of tables. Nothing outside this package depends on it.
"""
