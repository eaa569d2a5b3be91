"""k-means on 2-D points and document vectors, plus related unsupervised methods."""
