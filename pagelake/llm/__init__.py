"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and input text is never truncated;
- every input row produces one output row, including duplicates and rows with a null ``doc_id``;
- other columns are passed through, but an added column overwrites one with the same name;
- empty input produces an empty DataFrame with the usual output schema.

Functions named ``drop_...`` are row filters. They return exactly the input columns.
"""
