"""Training, tuning, persistence and scoring of prediction models."""
