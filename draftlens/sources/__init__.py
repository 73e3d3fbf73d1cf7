"""Scans of the exported tables, sheet files and stored web pages."""
