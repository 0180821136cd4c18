"""Column expressions: dates, code lists, diagnosis rules and severity variables."""
