"""Training data preparation, model fitting and scoring for MLlib classifiers."""
