"""Structured Streaming ingestion into tables."""
