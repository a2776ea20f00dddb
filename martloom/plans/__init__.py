"""Build planning: which marts a request needs, which are missing from the store, and which are stale."""
