"""Column expressions: calendar, rounding and ratio helpers, text parsing."""
