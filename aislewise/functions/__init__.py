"""Column expressions and shared NumPy helpers for vector operations."""
