"""Reusable relational building blocks on DataFrames."""
