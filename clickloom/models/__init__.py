"""Prediction, recommendation and segmentation models trained on historical shop data."""
