"""Entity resolution: identify the ids and names that belong to the same person."""
