"""LLM training data preparation: filtering, mixing, formatting and search.

The operators take and return DataFrames; `queries` applies each to a directory of corpus tables.
Nothing else in the library depends on this package.

Operators that add columns overwrite input columns with the same names and preserve the rest.
Operators that return a new table read only their documented columns. In both cases, other input
columns never affect the result, regardless of their names.
"""
