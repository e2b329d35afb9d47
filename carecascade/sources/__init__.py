"""Readers for register exports and side files, and the report writer."""
