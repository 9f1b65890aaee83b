"""Feed readers with declared schemas, rule-sheet loading and table sinks."""
