"""Refresh the bronze, silver and gold layers, as individual stages or one resumable run."""
