"""DataFrame transformations that work on any change log or versioned table."""
