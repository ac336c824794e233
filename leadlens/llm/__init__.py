"""Corpus preparation for language-model training.

Each module is one operator on a table of documents or vectors: it takes a
DataFrame and column names, and returns a DataFrame.  ``queries`` applies
them to stored tables.  Nothing else in the library imports this package.
"""
