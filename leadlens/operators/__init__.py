"""DataFrame-in, DataFrame-out operators of the lead-scoring workload."""
