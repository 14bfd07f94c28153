"""DataFrame transformations that cast, join, clean and validate the panel."""
