"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator over a DataFrame; ``jobs`` applies the operators to a
folder of tables. Nothing outside this subpackage imports it.
"""
