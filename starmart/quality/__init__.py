"""Data quality checks for source files, pay records, keys and totals."""
