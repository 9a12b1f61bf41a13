"""Reports on the collector's raw payloads and their ingestion outcomes."""
