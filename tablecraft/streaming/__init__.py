"""Structured Streaming versions of the batch jobs, reading files from a landing directory."""
