"""Column expressions: strict number parsing, period arithmetic, formatting."""
