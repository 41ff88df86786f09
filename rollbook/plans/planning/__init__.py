"""Estimates and predictions for capacity planning and student advising."""
