"""Readers and parsers for the raw crawled feeds and the entity catalog."""
