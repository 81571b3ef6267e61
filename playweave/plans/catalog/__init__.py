"""Jobs that maintain the artist catalogue and its aliases."""
