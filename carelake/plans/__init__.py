"""Jobs that read and write layer tables."""
