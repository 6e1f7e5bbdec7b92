"""Forecast model training, inference and evaluation. Samples stay on the executors."""
