"""Readers and writers for edge files, output directories and stored tables."""
