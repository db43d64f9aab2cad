"""Structured Streaming versions of the loan jobs."""
