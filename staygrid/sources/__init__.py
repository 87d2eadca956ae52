"""Readers for source tables, concept rules and CSV files with declared schemas."""
