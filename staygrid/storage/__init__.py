"""Storage for tables, reports and incrementally updated tables on any Hadoop file system."""
