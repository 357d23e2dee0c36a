"""Operators for preparing large text corpora for model training.

Every operator is a function from DataFrames to DataFrames; :mod:`courtcast.llm.queries`
applies each to its whole table. Nothing else in the library imports this subpackage.
"""
