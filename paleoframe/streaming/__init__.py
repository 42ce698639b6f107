"""Incremental cleaning of arriving raw files with Structured Streaming."""
