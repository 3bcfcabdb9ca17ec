"""Readers and writers for source tables, feeds, text exports and stored tables."""
