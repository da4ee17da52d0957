"""DataFrame operators: dense surrogate keys, size-aware lookups and joins, column and locale operators."""
