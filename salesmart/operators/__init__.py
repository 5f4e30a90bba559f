"""DataFrame operators of the sales mart: keys, star schema, checks and reports."""
