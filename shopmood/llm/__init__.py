"""Text corpus preparation for language model training: filtering, deduplication, search, tokenization and packing.

Nothing else in the library depends on this subpackage. Its operators handle edge cases consistently:

- Null text is treated as an empty string, and texts are never truncated.
- Each row is a separate document, so a repeated row is an ordinary duplicate.
- Operators that compare documents identify them by an integer id, which may be null or non-unique.
- Only the specified columns are read, so others cannot collide with output columns. Empty input returns no rows.
"""
