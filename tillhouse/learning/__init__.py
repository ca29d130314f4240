"""Prediction, segmentation and recommendation models trained on the silver tables."""
