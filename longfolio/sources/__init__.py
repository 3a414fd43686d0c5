"""Readers and writers for JSON-lines papers, Parquet tables and vocabularies."""
