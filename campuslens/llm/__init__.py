"""Preparation of text corpora for language-model training: deduplication, screening, scoring and packing."""
