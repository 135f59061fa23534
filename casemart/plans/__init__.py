"""Restartable jobs that chain operators to update stored tables."""
