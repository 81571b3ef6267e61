"""Jobs that ingest, validate, merge and export dumps."""
