"""Operators that turn raw pages and documents into training data for language models.

All operators follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- An empty input table produces an empty result with the usual schema.
- An operator reads only the columns it references. When it adds columns to its input, it overwrites
  any with the same name and leaves the rest unchanged.

Nothing else in the library depends on this package.
"""
