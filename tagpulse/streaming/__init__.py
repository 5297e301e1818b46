"""Structured Streaming versions of the cleaning, counting and scoring jobs."""
