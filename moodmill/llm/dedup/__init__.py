"""Corpus deduplication operators."""
