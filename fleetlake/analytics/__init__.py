"""Position and sales reports, implemented as DataFrame transformations."""
