"""Text corpus preparation for language model training: deduplication, filtering, scoring, mixing and formats."""
