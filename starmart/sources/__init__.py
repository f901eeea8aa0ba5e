"""I/O for table stores, CSV files and file systems."""
