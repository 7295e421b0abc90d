"""Text operators that prepare training corpora: filters, deduplication, extraction, encoding."""
