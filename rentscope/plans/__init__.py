"""Queries over a data folder: each function takes (spark, folder) and returns a DataFrame."""
