"""DataFrame transformations for the medallion layers and their shared building blocks."""
