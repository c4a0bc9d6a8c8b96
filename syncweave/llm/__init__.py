"""Preparation of training text: extraction, deduplication, scoring, tokens, packing, sharding, search."""
