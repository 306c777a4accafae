"""Operators that prepare text and vectors for model training: filters, deduplication, search and packing."""
