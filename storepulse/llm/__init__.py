"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

- They read only the columns they specify, so extra input columns never cause name collisions.
  Functions that filter or edit documents return all input columns.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Offsets are zero-based and measured in code points. End offsets are exclusive.
"""
