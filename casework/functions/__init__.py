"""Column expressions using only built-in Spark functions. Invalid input yields null, not an error."""
