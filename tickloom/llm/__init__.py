"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, plus ``lang`` or
``source`` where documented. They share these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Only the documented columns are read, so other columns cannot collide with output or
  intermediate columns.
- Operators with per-document output drop rows with a null id and deduplicate by id (see
  :func:`tickloom.llm.frames.deduplicate_by_key`). The tokenizer and the secret scanner operate
  row by row instead and preserve every row.
- Empty input produces an empty result with the usual schema.
"""
