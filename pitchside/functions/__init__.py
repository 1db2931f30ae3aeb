"""Column expressions: parsing raw text, scoring, rounding."""
