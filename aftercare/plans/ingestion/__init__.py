"""Jobs that ingest the raw files into the typed working table."""
