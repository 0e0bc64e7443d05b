"""Structured Streaming versions of the repair, profile and clean jobs."""
