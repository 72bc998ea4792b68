"""Column expressions for dates and times, numbers, JSON and delimited text."""
