"""Column expressions for text cleanup, type parsing, JSON, UTC time and report formatting."""
