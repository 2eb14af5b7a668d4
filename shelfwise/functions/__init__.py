"""Column expressions for feed values: identifiers, money, text, dates and names."""
