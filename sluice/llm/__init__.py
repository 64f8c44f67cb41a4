"""Operators that prepare language-model training data: scoring, cleaning, dedup and encoding."""
