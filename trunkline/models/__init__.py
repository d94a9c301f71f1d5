"""Prediction and clustering models trained on the tables."""
