"""Text preprocessing for LLM training: extraction, cleaning, deduplication and data mixing.

Nothing else in the library imports this package. Its operators take DataFrames and read only the
columns listed in their docstrings, so additional columns can have any name. `queries` applies each
operator to a folder of tables.
"""
