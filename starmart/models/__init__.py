"""Models fitted to the pay records, for budgeting and auditing."""
