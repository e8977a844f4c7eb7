"""File sinks for batch and streaming frames."""
