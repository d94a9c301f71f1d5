"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null id is treated like any other id. Rows with the same id and text are *duplicate rows*, and each gets a result.
- Empty input produces an empty result with the usual schema.
- An output column overwrites an input column of the same name. All other columns pass through unchanged,
  regardless of their names.
"""
