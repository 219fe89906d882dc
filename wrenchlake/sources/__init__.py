"""Readers and writers for the workshop tables."""
