"""Batch jobs, organized by domain.

A plan is a function from DataFrames to a DataFrame. Each has a corresponding `<name>_job(spark, data_dir)` that
reads the raw tables from a directory, runs the plan and writes any outputs.
"""
