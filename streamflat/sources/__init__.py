"""Table and stream sources, and the declared telemetry table."""
