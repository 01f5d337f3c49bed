"""Operators that take DataFrames and return DataFrames or model-sized results."""
