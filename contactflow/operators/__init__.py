"""DataFrame-level operators: keys, staging, table splits, checks and reports."""
