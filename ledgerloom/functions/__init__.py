"""Column expressions for string parsing, monetary arithmetic and dates."""
