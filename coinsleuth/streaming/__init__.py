"""Structured Streaming jobs over landing folders of captured documents and ledger lines."""
