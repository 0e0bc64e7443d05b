"""Column expressions: missing-value tests, trims, field splits, dates, code tables, CSV-rule checks."""
