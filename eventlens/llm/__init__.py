"""Operators for preparing large text corpora, each a function from DataFrames to DataFrames.

Every module holds one operator; ``jobs`` applies them to the tables of a folder.
"""
