"""Data preparation, training and evaluation for the points models."""
