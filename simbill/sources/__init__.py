"""Raw landing feeds and stored typed tables."""
