"""Web archives packaged as ZIP files. ``writer`` and ``reader`` are the jobs; the other modules implement the formats."""
