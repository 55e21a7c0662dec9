"""Operators that prepare training text: tokenizing, searching, filtering, de-duplicating and packing."""
