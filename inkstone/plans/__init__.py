"""Batch jobs over the project's tables, one function per job."""
