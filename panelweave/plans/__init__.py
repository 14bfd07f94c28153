"""Multi-step jobs that read from and write to storage: ingest, build, validate, publish, update."""
