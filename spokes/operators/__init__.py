"""DataFrame-in, DataFrame-out operators of the sales domain."""
