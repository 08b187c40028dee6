"""Column expressions and distributed ordering helpers shared by operators."""
