"""Jobs that evaluate the stored models."""
