"""Operators that turn raw documents into training data for language models.

Unless stated otherwise, the input documents are a DataFrame with an integer ``doc_id``, a string
``text`` and any other columns. Null text is treated as empty, and text is never truncated. Output
columns overwrite input columns of the same name; no other column names can conflict. Empty input
produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
