"""Readers and writers: source tables, databases, staged files, raw dumps and updatable tables."""
