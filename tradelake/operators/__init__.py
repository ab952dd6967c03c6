"""DataFrame-to-DataFrame transformations. None reads the system clock or modifies a stored table."""
