"""Operators that turn a crawl or document store into language-model training data.

Each operator takes a DataFrame of documents (or vectors) and returns a
DataFrame; ``jobs`` binds them to the tables of a data folder.
"""
