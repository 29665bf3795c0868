"""End-to-end plans: full refresh, incremental loads and merges into stored tables."""
