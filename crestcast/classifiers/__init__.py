"""Headline classifiers. Jobs accept any of these or a custom classifier."""
