"""Transformations and models that take and return DataFrames."""
