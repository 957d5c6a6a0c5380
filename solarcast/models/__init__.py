"""Training, tuning, inference and evaluation for solar production models."""
