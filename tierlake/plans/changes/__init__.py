"""Update silver and gold incrementally from inserts, updates and deletes, without a full reload."""
