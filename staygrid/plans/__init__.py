"""Extract the vital, intervention and static tables from either source's raw records."""
