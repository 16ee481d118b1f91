"""Operators that prepare documents and web pages as training data for language models."""
