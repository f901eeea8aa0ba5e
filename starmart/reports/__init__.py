"""Reports on spend, salaries and the workforce."""
