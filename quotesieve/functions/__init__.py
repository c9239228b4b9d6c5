"""Column expressions, plus a few per-document helpers that run on executors."""
