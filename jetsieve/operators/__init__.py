"""Reusable DataFrame transformations used by the jobs."""
