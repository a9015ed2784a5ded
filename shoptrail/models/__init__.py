"""Statistical and machine learning models for conversion and personalization."""
