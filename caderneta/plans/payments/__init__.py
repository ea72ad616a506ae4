"""Incoming payments: reconciliation of the two payment feeds, revenue, timeliness and audit."""
