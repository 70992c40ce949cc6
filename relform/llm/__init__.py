"""Operators that prepare text corpora, vectors and web pages for training language models."""
