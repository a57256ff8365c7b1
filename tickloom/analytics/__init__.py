"""Reports and indicators implemented as DataFrame transformations."""
