"""Readers for the project's tables and file layouts."""
