"""Readers of the stored tables and of landed bulletin files."""
