"""The cost model: three fact tables, their shared dimensions, and usage pricing rules."""
