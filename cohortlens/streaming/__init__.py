"""Structured Streaming jobs: specimens and CH calls as they arrive."""
