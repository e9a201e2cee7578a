"""Structured Streaming jobs that incrementally update tables from edges and edge changes."""
