"""Incremental jobs over the transaction feed with Structured Streaming."""
