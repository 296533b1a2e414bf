"""DataFrame-to-DataFrame transformations for bot detection and related analyses."""
