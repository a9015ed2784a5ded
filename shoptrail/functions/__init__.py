"""Column expressions: event fields, time arithmetic and JSON parsing."""
