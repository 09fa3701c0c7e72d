"""DataFrame operators: sliding windows, ranking, event patterns, reconciliation, sketches."""
