"""Column expressions that use only Spark built-ins and return null for invalid input."""
