"""Structured Streaming versions of the clickstream jobs."""
