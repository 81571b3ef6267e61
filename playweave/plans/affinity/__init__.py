"""Jobs that find related artists and similar users."""
