"""Data quality audits and repairs for the collected events."""
