"""Geospatial jobs. A listing counts as located if its coordinates are in range and not (0, 0)."""
