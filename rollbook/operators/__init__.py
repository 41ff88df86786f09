"""Generic DataFrame operators that take column names and table specs, with no student-specific logic."""
