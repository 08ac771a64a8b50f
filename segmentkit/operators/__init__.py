"""DataFrame-in, DataFrame-out operators of segmentation and stability monitoring."""
