"""Readers, writers and stores that persist data between job runs."""
