"""Column expressions: labels, calendar fields and money arithmetic."""
