"""Inverted indexes and search queries over them."""
