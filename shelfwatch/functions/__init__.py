"""Column expressions and domain constants used inside the operators."""
