"""DataFrame operators: lookups, table state, numbering and stream helpers."""
