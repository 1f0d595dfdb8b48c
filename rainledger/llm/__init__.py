"""Operators for preparing language-model training data: cleaning, deduplication, scoring,
search, mixing and formatting of document collections."""
