"""Readers and writers of request tables."""
