"""Jobs that build the star schema and append to it."""
