"""Readers and declared schemas of the retail tables."""
