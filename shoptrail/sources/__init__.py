"""Input readers, table writers and storage for intermediate results."""
