"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator and the query that applies it to a folder of
tables. Nothing else in the library imports this package.
"""
