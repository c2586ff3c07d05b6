"""Column expressions: strict token and JSON typing, label and taxonomy lookups, formatting."""
