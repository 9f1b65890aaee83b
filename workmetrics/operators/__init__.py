"""Generic DataFrame operators: de-duplication, interval joins, rule matching, grains, roll-ups, audits."""
