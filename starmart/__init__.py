"""A PySpark payroll warehouse that builds a star schema and reports from CSV source files."""

__version__ = "0.1.0"
