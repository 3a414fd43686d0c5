"""Prepare text for language-model training: filter, deduplicate, mix, pack and search."""
