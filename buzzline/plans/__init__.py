"""Composed plans: each function turns landing DataFrames into one result DataFrame."""
