"""Operators that prepare text for training language models: tokens, filters, near-duplicates, packing."""
