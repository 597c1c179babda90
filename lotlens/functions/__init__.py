"""Column expressions for strings, numbers, dates, file IDs and JSON in auction data."""
