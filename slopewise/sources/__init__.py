"""Readers for tables and text files, and parsers that convert lines into typed records."""
