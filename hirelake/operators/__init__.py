"""Reusable DataFrame operators: deduplication, merging, ranking, similarity and graphs."""
