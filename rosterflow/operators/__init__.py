"""Reusable relational building blocks; each takes and returns DataFrames."""
