"""DataFrame transformations for detection, screening and reporting."""
