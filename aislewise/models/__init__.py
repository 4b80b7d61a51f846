"""Artifacts trained or built from the data and saved for reuse: word models, index, classifiers."""
