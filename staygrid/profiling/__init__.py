"""Descriptive statistics of the source tables, the stays and the extracted tables."""
