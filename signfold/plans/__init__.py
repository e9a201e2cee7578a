"""Helpers that keep Spark plans short, balanced and resilient to executor loss."""
