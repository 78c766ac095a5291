"""DataFrame-in, DataFrame-out operators, one module per kind of work."""
