"""Readers and writers: N-Triples, CSV, stored tables, layouts and scratch space."""
