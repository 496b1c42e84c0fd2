"""Column expressions for text, numbers, dates, HTML and football scoring rules."""
