"""Operators for preparing language-model training data: scoring, filtering, search, tokens."""
