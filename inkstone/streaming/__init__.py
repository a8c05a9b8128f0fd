"""Structured Streaming jobs: feed ingestion, running counts, online training and evaluation."""
