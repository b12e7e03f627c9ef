"""DataFrame transformations that each process any number of series at once."""
