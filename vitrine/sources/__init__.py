"""Readers and writers for the catalogue's tables, messages, pages and files."""
