"""Forecasting, prediction and segmentation models trained on the event archive."""
