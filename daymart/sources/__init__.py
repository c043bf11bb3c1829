"""Readers for the raw feeds and writers for built tables."""
