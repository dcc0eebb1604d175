"""Operators that prepare text for language-model training: filters, deduplication,
redaction, tokenised outputs. Each module holds one operator and its query."""
