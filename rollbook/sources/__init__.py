"""I/O for reading input folders, publishing output folders and storing intermediate tables."""
