"""DataFrame transformations over chat messages and members."""
