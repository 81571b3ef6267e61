"""Jobs that serve recommendations from a stored model."""
