"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame and the names of its input columns, and follows these conventions:

- All other columns are ignored, regardless of their names.
- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id are dropped because the output cannot reference them.
- Ids should be unique. If a row is duplicated, each copy is counted and gets an output row.
- Empty input produces an empty result with the usual schema.
- Reused intermediate results are materialized to shared storage to tolerate executor loss.

Nothing else in the library depends on this package.
"""
