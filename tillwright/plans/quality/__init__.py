"""Data profiling, key checks and the data quality gate for the raw feeds."""
