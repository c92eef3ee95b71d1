"""Reusable DataFrame transformations behind the jobs."""
