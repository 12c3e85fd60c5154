"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, with its method
and the results it gives for odd input in its docstring. ``salescope.llm.queries`` applies
them to the tables of a folder.
"""
