"""Jobs that fit, tune, refresh and publish models."""
