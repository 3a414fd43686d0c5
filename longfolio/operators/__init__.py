"""DataFrame transformations: count, filter, rank, sample, join and summarize papers."""
