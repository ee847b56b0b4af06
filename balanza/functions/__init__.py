"""Column expressions: period codes, fiscal calendar, labels, ratios, rounding and locale numbers."""
