"""CSV ingestion jobs that load, validate, convert and append incoming files."""
