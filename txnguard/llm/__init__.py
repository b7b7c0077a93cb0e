"""Operators that prepare text corpora, conversations and embeddings for model training.

Nothing else in the library imports this package. Each module holds one operator over
plain DataFrames; :mod:`txnguard.llm.queries` applies them to whole stored tables.
"""
