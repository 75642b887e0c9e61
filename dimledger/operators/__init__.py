"""DataFrame transformations that work with arbitrary key and attribute columns."""
