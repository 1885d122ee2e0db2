"""DataFrame operators that Spark does not provide, designed to handle key skew."""
