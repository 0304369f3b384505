"""DataFrame operators over the academic tables."""
