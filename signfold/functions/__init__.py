"""Column expressions for signs, ranks, counts and field parsing."""
