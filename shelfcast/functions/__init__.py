"""Column expressions for dates, prices, error metrics and literals."""
