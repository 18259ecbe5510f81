"""Readers of the operational tables."""
