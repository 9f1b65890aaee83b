"""Column expressions: keys, calendar buckets and score curves."""
