"""Sketches and sampling for low-cost approximate queries."""
