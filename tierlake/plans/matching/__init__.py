"""Entity resolution by contact details, addresses, names and merge history."""
