"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder.
"""
