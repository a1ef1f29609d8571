"""Performance metrics for carriers and their scheduled services."""
