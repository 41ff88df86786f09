"""Ingestion, versioning and reporting for the application's JSON events."""
