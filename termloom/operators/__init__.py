"""DataFrame transformations for cleaning, counting, weighting, ranking and model training."""
