"""Standard climate reports, implemented as DataFrame transformations."""
