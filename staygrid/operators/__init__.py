"""DataFrame operators for time-bounded entities and their point-in-time readings and intervals."""
