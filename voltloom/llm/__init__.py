"""Text preprocessing for LLMs: scanning, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with `doc_id` and `text` columns; some also read `lang`
and `source`. Null text is treated as an empty string, input text is never truncated, and empty
input produces empty output. Other columns do not affect the result, regardless of their names,
and operators that return documents pass them through unchanged.
"""
