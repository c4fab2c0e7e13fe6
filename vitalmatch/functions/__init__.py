"""Column expressions: text, dates, identifiers and field scores."""
