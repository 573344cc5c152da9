"""Readers of landed tables and scans of listing pages."""
