"""Readers and writers: message folders or topics, the archive, keyed tables."""
