"""Checks that replicated data is complete, internally consistent and matches the source."""
