"""The eight published tables and the refresh that builds them from landed responses."""
