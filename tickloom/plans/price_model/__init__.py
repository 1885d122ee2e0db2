"""Per-symbol linear models that forecast the price 30 ticks ahead from the previous 30 prices."""
