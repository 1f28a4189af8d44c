"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes documents with ``doc_id`` and ``text``, and:

- treats null text as an empty string;
- ignores all other columns, regardless of their names;
- treats rows with null or duplicate ids as regular documents;
- returns an empty DataFrame with the usual schema for empty input.

Nothing else in the library imports this package.
"""
