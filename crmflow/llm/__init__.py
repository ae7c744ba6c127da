"""Operators that prepare text, conversations and embeddings as training data for language models.

Nothing else in the library depends on this package.
"""
