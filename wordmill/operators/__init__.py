"""DataFrame-in, DataFrame-out operators the jobs are built from."""
