"""Column expressions: parsing, geography, product classification, rules."""
