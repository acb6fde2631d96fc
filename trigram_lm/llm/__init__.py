"""Preparation of language-model training data: filters, near-duplicates, packing, sharding."""
