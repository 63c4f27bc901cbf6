"""Column expressions and naming conventions shared by the operators."""
