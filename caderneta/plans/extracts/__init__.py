"""Routine extracts and counts, each built on a single operator. They also serve as operator usage examples."""
