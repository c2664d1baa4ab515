"""Corpus preparation for language model training, from extraction and filtering to encoding and publishing.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- IDs may be null or duplicated. When an operator prefers the smaller ID, nulls sort last.
- Other columns pass through unchanged regardless of name, except that an output column overwrites
  an input column with the same name.
- An empty input produces an empty DataFrame with the usual output schema.
"""
