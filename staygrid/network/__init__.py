"""The multi-hospital network source, whose rows use minute offsets, labels and numeric strings."""
