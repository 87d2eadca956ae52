"""The centre source: single-hospital data with timestamps and numeric item ids."""
