"""Column-level helpers: field extraction, strict numbers, time and text formatting."""
