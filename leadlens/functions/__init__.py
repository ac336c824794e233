"""Column builders: derived features, scoring rules, cell parsing, ordered totals."""
