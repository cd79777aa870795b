"""functions of the sales warehouse."""
