"""Column expressions for type conversions, string handling, keys, date parts and measures."""
