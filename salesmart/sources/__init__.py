"""sources of the sales warehouse."""
