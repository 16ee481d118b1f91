"""DataFrame -> DataFrame operators of the review workload."""
