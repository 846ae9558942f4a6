"""DataFrame transformations. None of them write to a table."""
