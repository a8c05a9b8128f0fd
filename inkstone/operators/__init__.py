"""Reusable DataFrame operators: ordered scans, metric aggregation, batching and the network jobs."""
