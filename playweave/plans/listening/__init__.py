"""Jobs that clean, profile and split the play counts."""
