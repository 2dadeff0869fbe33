"""General-purpose DataFrame operations not built into Spark, designed to handle key skew."""
