"""DataFrame-to-DataFrame building blocks of the star schema and its upkeep."""
