"""Column expressions for strings, timestamps, coordinates, predicates and aggregation."""
