"""Experiment tracking for training runs."""
