"""Idempotent batch jobs that load, merge, publish and refresh stored tables."""
