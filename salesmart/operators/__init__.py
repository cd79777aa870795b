"""operators of the sales warehouse."""
