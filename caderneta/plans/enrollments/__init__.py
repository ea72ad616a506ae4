"""Enrollment trends: headcount, retention, withdrawals and course progression."""
