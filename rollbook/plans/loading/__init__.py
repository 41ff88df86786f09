"""Load raw exports and forms into constrained tables and quarantine invalid rows."""
