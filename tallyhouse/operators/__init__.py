"""Reusable DataFrame transformations, each designed to handle heavily skewed keys."""
