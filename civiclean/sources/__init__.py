"""Readers: the landing line tables, raw CSV files as line tables, and CSV records."""
