"""Structured Streaming upkeep of current samples, per-function totals, the
report and report-file arrivals."""
