"""Analytics, schema-aware partitioning and pattern queries for RDF knowledge graphs on Spark."""

from tripleloom.functions.terms import RDF_TYPE
from tripleloom.graph import Graph

__all__ = ["RDF_TYPE", "Graph"]
