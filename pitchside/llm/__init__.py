"""Operators that prepare text corpora for training language models.

Each module is one operator with a general interface on DataFrames; ``jobs``
applies the operators to the tables of a data folder.
"""
