"""Track listing inserts, updates, moves and deletes across daily full snapshots."""
