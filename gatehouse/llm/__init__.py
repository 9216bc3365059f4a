"""Operators that prepare documents for training language models: text
extraction, deduplication, filtering, decontamination, scoring and mixing."""
