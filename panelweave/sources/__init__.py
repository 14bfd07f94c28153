"""Readers and writers: stored tables, delivered files, codebooks and annotated Parquet."""
