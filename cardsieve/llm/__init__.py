"""Text preprocessing for LLM training: filter, deduplicate, tokenize, shard and format.

Operators take DataFrames of *documents* with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and long text is never truncated.
* Empty input produces an empty result with the usual schema.
* Other columns pass through unchanged, unless an output column with the same name
  overwrites them.

Nothing else in the library imports this package.
"""
