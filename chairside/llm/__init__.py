"""Operators that prepare text, chat and embedding tables as training data.

Every operator takes and returns DataFrames and is independent of the practice's own tables.
"""
