"""Readers for raw files and typed tables, and writers for job results."""
