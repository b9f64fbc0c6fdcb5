"""Structured Streaming forms of the log jobs and the dashboard feeds."""
