"""Prediction datasets built from extracted features: labels, splits, matrices and vectors."""
