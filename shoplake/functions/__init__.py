"""Column-level helpers: strict parsing, money, rounding, text lookups and display."""
