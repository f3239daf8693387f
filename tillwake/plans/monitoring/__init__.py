"""Health monitoring for the change log, its consumer and the stored tables."""
