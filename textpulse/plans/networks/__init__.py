"""Network analysis of entities and communities."""
