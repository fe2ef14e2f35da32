"""Prepare text for language-model training: extract, filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, an operator

- preserves every row, including duplicates, and adds its output as new columns,
- overwrites input columns that share a name with an output column, and passes the rest through,
- treats null text as empty and never truncates its input text, and
- returns an empty DataFrame for empty input.
"""
