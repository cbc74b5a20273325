"""Training, persistence and inference for the fog classifiers."""
