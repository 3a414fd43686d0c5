"""Structured Streaming versions of the jobs, for processing corpora incrementally."""
