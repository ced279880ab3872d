"""Reusable, site-independent DataFrame transformations."""
