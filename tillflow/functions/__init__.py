"""Column expressions: CSV line splitting, strict parsers, names and encryption."""
