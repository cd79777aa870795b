"""plans of the sales warehouse."""
