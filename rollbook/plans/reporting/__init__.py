"""Stored counts and analytic reports on enrollments."""
