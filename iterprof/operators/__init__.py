"""DataFrame operators: export catalogue, current records and totals,
iteration series, run catalogue, size-checked joins and top-k."""
