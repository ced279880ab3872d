"""Column expressions and a small executor-side helper for HTML extraction."""
