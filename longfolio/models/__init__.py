"""Models trained on a corpus: token estimation, section classification and keyword expansion."""
