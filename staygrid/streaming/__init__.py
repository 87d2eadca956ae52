"""Incrementally updated tables that accept arbitrarily late data."""
