"""Preparation of language-model training text: filtering, deduplication, scoring and packing."""
