"""Curate long-document summarization corpora on Apache Spark."""

__version__ = "0.1.0"
