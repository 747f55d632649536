"""Operators that turn a raw corpus into training data for language models.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these
conventions:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Every row is a separate document, even if its id is null or duplicated.
- Extra columns never affect the result. Operators that add columns to their input overwrite any
  existing column with the same name.
- Empty input produces an empty result with the usual schema.
"""
