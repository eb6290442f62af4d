"""Corpus preparation for language-model training: search, deduplication, cleaning, mixing, encoding.

Operators take DataFrames and return DataFrames; ``queries`` applies them to the tables
of a data folder. Nothing else in the library imports this package.
"""
