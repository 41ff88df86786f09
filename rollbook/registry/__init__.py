"""Registry table definitions and business rules shared across jobs."""
