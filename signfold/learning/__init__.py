"""Models that use neighborhood features to predict whether two vertices share a cluster."""
