"""DataFrame transformations that turn transfers into profiles, networks and metrics."""
