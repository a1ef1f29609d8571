"""Data quality checks for missing, inconsistent and implausible flight data."""
