"""Column expressions. Every function takes columns (or their names) and returns a column."""
