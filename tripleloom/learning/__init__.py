"""Models trained on the graph, its query log and its run logs."""
