"""Column expressions: team-label parsing, surrogate keys and name normalisation."""
