"""Fault-tolerant Structured Streaming queries that keep tables up to date."""
