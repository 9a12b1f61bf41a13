"""Jobs that ingest landed payloads and boundary files into tables."""
