"""Reusable DataFrame transformations that process any number of keyed series at once."""
