"""Descriptive analyses. Each takes DataFrames of raw records and returns a DataFrame."""
