"""Gold-level reports: exact counts by type and location, and estimates from sketches."""
