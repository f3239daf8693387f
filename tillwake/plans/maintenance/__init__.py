"""Jobs that load, rewrite, purge and republish stored data."""
