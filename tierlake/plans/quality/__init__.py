"""Data quality checks for individual layers, cross-layer consistency and daily loads."""
