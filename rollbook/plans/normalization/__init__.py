"""Normalize wide rows into related tables and migrate table schemas."""
