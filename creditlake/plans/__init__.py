"""Table builders: bronze, silver and gold layers, marts and whole jobs."""
