"""Query plan helpers that preserve parallelism on skewed keys and large tables."""
