"""Column expressions over RDF terms and statements."""
