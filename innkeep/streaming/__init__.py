"""Structured Streaming versions of the request, booking and revenue jobs."""
