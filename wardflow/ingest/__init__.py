"""Jobs that ingest external data into typed tables."""
