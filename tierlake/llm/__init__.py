"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. All operators follow these rules:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Other columns pass through, unless an output column of the same name overwrites them.
- An empty corpus produces an empty result with the usual output schema.

Each operator documents how it handles null ids, ties and duplicate rows.
"""
