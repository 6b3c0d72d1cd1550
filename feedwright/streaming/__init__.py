"""Structured Streaming versions of the refresh and the survey feedback jobs."""
