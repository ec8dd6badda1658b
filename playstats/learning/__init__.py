"""Models trained on the listening history, each with an evaluation metric computed on held-out data."""
