"""Inputs and outputs: Parquet tables, report text, real export trees,
report files and the samples table."""
