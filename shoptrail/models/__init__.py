"""Prediction, recommendation and clustering models trained on the logs."""
