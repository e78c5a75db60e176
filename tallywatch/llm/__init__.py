"""Prepare text corpora for training language models: extract, filter, deduplicate and tokenize.

Each operator has its own module, and ``jobs`` binds the operators to the corpus tables. Nothing
else in the library depends on this package.

All operators process texts of any length without truncation and accept extra columns of any name.
Operators that return documents pass extra columns through, but overwrite any that share a name
with an output column.
"""
