"""Column expressions: UTC calendar parts, exact money rounding, row-to-JSON."""
