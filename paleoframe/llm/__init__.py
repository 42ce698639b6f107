"""Operators that prepare training text: filtering, deduplication, tokenising, packing and search."""
