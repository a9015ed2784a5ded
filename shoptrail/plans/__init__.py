"""Core data model: actions, attribution, orders, and the journey and Sankey tables."""
