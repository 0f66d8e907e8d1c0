"""Readers for the registry tables and delivered files, and table writers."""
