"""DataFrame operators: snapshots, splits, reports, profiling, text and models."""
