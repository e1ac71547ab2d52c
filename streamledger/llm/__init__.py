"""Operators that prepare text corpora for training language models.

Each module is one operator on DataFrames; ``jobs`` applies them to the tables of a
folder.  Every operator accepts extra columns, nulls and empty tables, reads whole
texts, and says in its docstring what odd rows give.  A result column replaces an
input column of the same name.
"""
