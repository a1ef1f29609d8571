"""Table maintenance: revision merges, deduplication, lookup refreshes and derived tables."""
