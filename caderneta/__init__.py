"""Reporting and analytics for a chain of schools, built on Spark DataFrames."""

__version__ = "0.1.0"
