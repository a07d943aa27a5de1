"""Operators for preparing text, vectors and conversations as training data."""
