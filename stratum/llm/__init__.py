"""Preparation of language-model training data from document tables.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a folder. Nothing outside this package uses it.
"""
