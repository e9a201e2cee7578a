"""Tests for the shuffle volume, write volume and memory usage of graph operators."""
