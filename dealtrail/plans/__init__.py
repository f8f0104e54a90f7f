"""Data models for the deal domain, implemented as DataFrame transformations."""
