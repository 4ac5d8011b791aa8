"""DataFrame-in, DataFrame-out operators used by the jobs."""
