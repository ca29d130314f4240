"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated. Tasks process blocks of a few megabytes, and
  need about 40 bytes of memory per character for any text larger than a block.
- Every input row produces its own result, even if its id is null or duplicated. Empty input produces empty output.
- Extra columns are ignored, regardless of their names. Filters return the input columns unchanged.

Nothing else in the library imports this package.
"""
