"""DataFrame-to-DataFrame transformations that do not read input tables or the system clock."""
