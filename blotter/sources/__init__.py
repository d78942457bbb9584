"""Readers and writers for input records and results."""
