"""Operators that prepare text and web pages for training language models.

The operators take DataFrames; `jobs` applies each of them to a directory of tables. Documents have
the columns `doc_id` and `text`. Nothing else in the library depends on this package.

Unless documented otherwise, every operator handles edge cases the same way:

- it preserves all rows, including duplicates, and returns an empty result for empty input;
- it passes other columns through, overwriting any that share a name with its output columns;
- it reads text of any length without truncation, and treats null text as empty.
"""
