"""Column expressions for geometry, parsing, seeded random values and frequency thresholds."""
