"""Bulk updates, deletes and merges. Each publishes new tables and leaves its input intact."""
