"""DataFrame -> DataFrame operators over fixes, summaries and serving tables."""
