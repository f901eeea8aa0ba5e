"""Generic DataFrame transformations that are independent of the payroll domain and scale to very large groups."""
