"""Warehouse models and the batch jobs that build and validate them."""
