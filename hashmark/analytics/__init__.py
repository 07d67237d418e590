"""Football analytics implemented as DataFrame transformations."""
