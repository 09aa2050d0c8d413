"""Column expressions for the log layouts."""
