"""DataFrame-to-DataFrame transforms: the analytic operators."""
