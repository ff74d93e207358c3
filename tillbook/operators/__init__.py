"""DataFrame transformations for cleaning, metrics, reporting and further analyses."""
