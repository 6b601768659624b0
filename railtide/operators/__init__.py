"""General-purpose DataFrame operators shared across jobs."""
