"""Exact n-gram Jaccard self-join. ``join`` provides the operator, and the other modules implement its steps."""
