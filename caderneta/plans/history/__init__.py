"""Incrementally maintained tables and change detection between runs."""
