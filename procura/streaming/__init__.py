"""Structured Streaming jobs that keep the contract tables current as new exports arrive."""
