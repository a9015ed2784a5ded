"""Exact reports on discovery methods, products, marketing, navigation and visitors."""
