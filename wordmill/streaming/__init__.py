"""Structured Streaming forms of the counting and edit-merging jobs."""
