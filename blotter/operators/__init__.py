"""Reusable DataFrame transformations shared by the analyses, models and streaming jobs."""
