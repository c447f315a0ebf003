"""Operators for preparing text corpora: scanning, classifying, de-duplicating,
searching, tokenizing and sharding documents.

Every operator takes a DataFrame plus the names of its id and text columns and
reads no other column, so extra columns never clash with its own.  A null text
counts as an empty one unless an operator's docstring says otherwise.
"""
