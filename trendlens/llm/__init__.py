"""Operators that prepare text corpora for language-model training.

Each operator takes a DataFrame of documents, selects the columns it needs by
name (extra columns never clash) and returns one row per document or link.
"""
