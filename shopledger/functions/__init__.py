"""Column expressions: null tokens, row hashes, casts, dates and money."""
