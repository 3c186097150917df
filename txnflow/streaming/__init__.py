"""Structured Streaming consumers of the transactions topic."""
