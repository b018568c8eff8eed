"""Corpus preparation for language-model training: tokenising, filtering, deduplicating and scoring."""
