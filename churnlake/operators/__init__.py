"""Reusable DataFrame transformations that work with arbitrary column names."""
