"""Scheduled hospital metrics, defined as DataFrame transformations."""
