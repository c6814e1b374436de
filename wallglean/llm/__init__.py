"""Text preprocessing for LLM training: filtering, deduplication, pseudonymisation, tokenisation and chat templates.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. They return the input rows with all
their columns, plus the operator's output columns. An output column replaces an input column of the same name, and an
empty input produces an empty result with the usual schema.
"""
