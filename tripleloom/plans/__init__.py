"""Read plans that determine which partitions and fragments a workload's patterns need."""
