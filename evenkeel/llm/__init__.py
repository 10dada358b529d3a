"""Operators that turn a text corpus into training data for language models.

Unless noted otherwise, inputs are DataFrames with an integer ``doc_id`` column and a ``text`` column. Conventions:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as empty, text is never truncated, and an empty input produces an empty result.
- Operators that add columns overwrite input columns with the same names. Other operators ignore extra columns.
"""
