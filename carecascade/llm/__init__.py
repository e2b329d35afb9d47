"""Operators that prepare text, embeddings and conversations as training data for language models."""
