"""Ingest paginated endpoints into bronze, and report on crawl outcomes."""
