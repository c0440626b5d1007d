"""Column expressions and distributed exact-rank helpers."""
