"""Readers for uploaded landing files: CSV, JSON lines and column-oriented JSON."""
