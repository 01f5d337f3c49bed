"""Column expressions and the NumPy helpers used by the vector expressions."""
