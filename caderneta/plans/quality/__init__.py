"""Data quality checks for malformed responses, unparseable values, misaligned columns and catch-all accounts."""
