"""streaming of the sales warehouse."""
