"""Text corpus preparation for language model training: cleaning, deduplication, tokenization and packing."""
