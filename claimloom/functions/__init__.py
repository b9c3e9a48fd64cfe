"""Column expressions for text cleaning, codes, dates, labels, rounding and similarity."""
