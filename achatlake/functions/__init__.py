"""Column expressions: parsing, labels, money sums and JSON records."""
