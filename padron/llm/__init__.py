"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Null text is treated as
an empty string, and text is never truncated. Other columns, regardless of name, are ignored by
reports and passed through unchanged by filters. Empty input produces an empty result.
"""
