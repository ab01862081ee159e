"""Readers and writers for the raw extracts and the star tables."""
