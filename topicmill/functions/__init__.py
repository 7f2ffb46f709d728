"""Column expressions for text, JSON and time, using Spark's built-in functions."""
