"""Training, evaluation, explanation and promotion of demand models."""
