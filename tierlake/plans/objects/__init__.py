"""Jobs that store uploaded objects in the lake by path and read their contents."""
