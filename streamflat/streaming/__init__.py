"""Structured Streaming jobs: the flatten job, keyed state, watermarks and replay-safe writers."""
