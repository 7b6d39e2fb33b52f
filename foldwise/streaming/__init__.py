"""Structured Streaming jobs over an append-only experiment log."""
