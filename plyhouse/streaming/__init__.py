"""Structured Streaming jobs. Each writes its results to tables and can be stopped and restarted."""
