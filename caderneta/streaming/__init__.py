"""Structured Streaming jobs that incrementally update tables as feed data arrives.

Attendance is posted weeks late and payments are backdated by years, so the jobs use no watermarks and never drop
late data. Each `start_*` function takes streaming DataFrames and an output folder, which holds both the tables and
the checkpoints. A job restarted on the same folder resumes without data loss or duplicates.
"""
