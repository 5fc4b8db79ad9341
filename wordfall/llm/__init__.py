"""Training data preparation for language models: scoring, deduplication, packing and archiving."""
