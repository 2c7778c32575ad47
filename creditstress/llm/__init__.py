"""Operators that turn crawled text into training data for language models.

Each module holds one operator on Spark DataFrames; ``jobs`` runs them over
the tables of a folder. Nothing else in the library depends on this package.
"""
