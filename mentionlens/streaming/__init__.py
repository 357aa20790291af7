"""Structured Streaming versions of the crawl jobs."""
