"""Operators that turn a large text corpus into training data for language models.

Nothing else in the library depends on this package. Unless its docstring says otherwise, every
operator handles edge cases in the same way:

- Rows with a null id are dropped. Duplicate ids are resolved by keeping the maximum row.
- Null text is treated as an empty string. Text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of name. Those listed in `carry` are passed through,
  unless the result already has a column of that name.
"""
