"""Text corpus preprocessing for language model training.

The operators take *documents*: rows with an integer ``doc_id``, a ``text`` and any other columns. Unless a
docstring says otherwise, all operators follow these conventions.

- Null text is treated as an empty string. Text is never truncated.
- IDs may be null or duplicated. Each row is a separate document, and nulls sort last when selecting the smallest ID.
- An operator that adds columns overwrites input columns with the same names and preserves all others.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
