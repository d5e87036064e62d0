"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder.  Nothing else in the library imports this subpackage.
"""
