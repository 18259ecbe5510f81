"""Composed alert plans, runs and the named jobs."""
