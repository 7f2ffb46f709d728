"""DataFrame transformations for training, scoring and downstream analytics."""
