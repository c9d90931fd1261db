"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and search.

Text operators take a DataFrame with the columns `doc_id` and `text`. Nothing else in the library
depends on this package.
"""
