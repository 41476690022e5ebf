"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame with its
parameters spelled out, and thin runners that read the tables under a folder. Nothing
else in the library imports this package.
"""
