"""Jobs that chain operators and persist their output."""
