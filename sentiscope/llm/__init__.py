"""Operators for preparing language-model training text: cleaning, deduplication, scoring, tokens and sharding."""
