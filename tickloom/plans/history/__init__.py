"""Daily and minute-level price history."""
