"""Corpus work for language-model training data: search, deduplication, scoring, mixing and sharding of documents."""
