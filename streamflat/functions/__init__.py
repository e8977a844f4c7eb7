"""Column expressions: strict JSON decoding over VARIANT and declared schemas."""
