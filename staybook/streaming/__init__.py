"""Structured Streaming versions of the capacity and stay jobs."""
