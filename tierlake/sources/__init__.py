"""Data sources and sinks: lake tables, individual storage objects and paginated endpoints."""
