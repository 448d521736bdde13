"""Operators that prepare training text: filtering, deduplication, cleaning, encoding and archives."""
