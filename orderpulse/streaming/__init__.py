"""Structured Streaming jobs over the order log."""
