"""DataFrame-to-DataFrame operators of the costing workload."""
