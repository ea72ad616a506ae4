"""Data sources and sinks: feed tables, landed responses, stored tables and exports."""
