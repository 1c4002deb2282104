"""Tests for the class clustering pipeline, from class metrics to the class index."""

import random

import pytest

from tests import brute
from tests.helpers import make_graph, read_graph, read_rows
from tripleloom.jobs.clustering import ClassMetrics
from tripleloom.operators.relational import create_local_df
from tripleloom.queries import partitioning
from tripleloom.queries.inputs import SCHEMAS, K

UNIVERSITY_TRIPLES = """s1 a Student, s2 a Student, s3 a Student, s3 a Assistant, s4 a Student, p1 a Professor, c1 a Course,
    c2 a Course, d1 a Department, u1 a University, s1 takes c1, s2 takes c1, s2 takes c2, s3 takes c2, s1 advisor p1,
    s3 advisor p1, p1 teaches c1, p1 worksFor d1, s1 memberOf d1, s2 memberOf d1, d1 partOf u1, x1 seeAlso x2,
    s1 name "Ann", p1 name "Bo", s4 name "Cy", x1 name "Di" """


def expected_results(data_dir: str) -> dict:
    graph = read_graph(data_dir)
    schema_edges = brute.distinct_non_null_rows(read_rows(data_dir, "schema_edges"))
    reference = brute.ReferenceClustering(graph, schema_edges, K)
    return {
        partitioning.schema_betweenness: [
            (cls, raw, float(reference.bc[cls]))
            for cls, raw in reference.raw_bc.items()
        ],
        partitioning.class_importance: [
            (cls, float(reference.bc[cls]), reference.freq[cls], float(score))
            for cls, score in reference.importance.items()
        ],
        partitioning.centroids: [
            (i, cls, reference.importance[cls])
            for i, cls in enumerate(reference.centroids)
        ],
        partitioning.cardinality_closeness: [
            (*row[:3], row[4]) for row in reference.weighted if not row[3]
        ],
        partitioning.weighted_schema: reference.weighted,
        partitioning.centroid_paths: [
            (*key, float(dist), *rest) for key, (dist, *rest) in reference.paths.items()
        ],
        partitioning.class_dependence: [
            (*key, float(dep), reference.rank[key])
            for key, dep in reference.dep.items()
        ],
        partitioning.assign_classes: reference.assigned.items(),
        partitioning.class_index: [
            (*key, role) for key, role in reference.index.items()
        ],
        partitioning.partition_graph: brute.place(graph, reference.index, K),
    }


def test_importance_is_zero_when_centrality_is_uniform(spark, folder):
    ring_edges = [
        (f"<http:{i}>", f"<p{step}>", f"<http:{(i + step) % 11}>")
        for i in range(11)
        for step in (1, 3)
    ]
    metrics = ClassMetrics(
        folder,
        make_graph(spark, []),
        create_local_df(spark, ring_edges, SCHEMAS["schema_edges"]),
    )
    assert {row.importance for row in metrics.importance.collect()} == {0.0}
