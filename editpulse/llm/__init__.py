"""Operators for preparing language-model training text: scoring, deduplication, mixing, tokenising."""
