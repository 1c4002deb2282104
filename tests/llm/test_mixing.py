"""Test raking (iterative proportional fitting) to multiple targets and sampling at the fitted rates."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, get_executed_plan, to_tuples
from tripleloom.llm.mixing import MixtureTarget, sample_documents, fit_mixture
from tripleloom.llm.recipe import with_mixing_columns
from tripleloom.operators.relational import create_local_df

CELLS_SCHEMA = "doc_id bigint, source string, lang string, n_tokens bigint"


def compute_shares(sampled_df, group_col, weight_col):
    totals = dict(
        to_tuples(
            sampled_df.groupBy(group_col).agg(F.sum(col("n_tokens") * col(weight_col)))
        )
    )
    return {
        category: total / sum(totals.values()) for category, total in totals.items()
    }


def test_matches_three_marginals_simultaneously(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'books', IF(id % 10 = 1, NULL, 'web')) AS source",
        "IF(id % 6 = 0 OR id % 7 = 0, 'de', 'en') AS lang",
        "IF(id % 14 = 0, 0, id % 11 % 3) AS topic",
        "10 + id % 90 AS n_tokens",
    )
    source_shares = {"books": 0.5, "web": 0.4, None: 0.1}
    lang_shares = {"de": 0.5, "en": 0.5}
    targets = [
        MixtureTarget("source", source_shares | {"absent": 3}),
        MixtureTarget("lang", lang_shares),
        MixtureTarget("topic", exponent=0),
    ]
    sampled_df = sample_documents(docs, fit_mixture(docs, targets, budget_share=0.3))
    for weight_col, tolerance in (("rate", 0.003), ("copies", 0.015)):
        assert compute_shares(sampled_df, "source", weight_col) == pytest.approx(
            source_shares, abs=tolerance
        )
        assert compute_shares(sampled_df, "lang", weight_col) == pytest.approx(
            lang_shares, abs=tolerance
        )
        assert compute_shares(sampled_df, "topic", weight_col) == pytest.approx(
            dict.fromkeys(range(3), 1 / 3), abs=tolerance
        )
    assert sampled_df.selectExpr("sum(n_tokens * copies) / sum(n_tokens)").first()[
        0
    ] == pytest.approx(0.3, abs=0.01)
    assert not any(
        name in get_executed_plan(sampled_df)
        for name in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )


def test_rates_match_reference_matrix_raking(spark):
    token_counts = np.array([[50.0, 10], [20, 20]])
    source_shares = np.array([1, 3]) / 4
    lang_shares = np.array([1, 1]) / 2
    cells = [
        (2 * i + j, "ab"[i], "xy"[j], int(n))
        for (i, j), n in np.ndenumerate(token_counts)
    ]
    docs = create_local_df(spark, cells, CELLS_SCHEMA)
    targets = [
        MixtureTarget("source", {"a": 1, "b": 3}),
        MixtureTarget("lang", exponent=0),
    ]
    mixture = fit_mixture(docs, targets, budget_share=2, max_rate=10, tolerance=1e-4)
    raked = token_counts.copy()
    for _ in range(100):
        raked *= (200 * source_shares / raked.sum(axis=1))[:, None]
        raked *= 200 * lang_shares / raked.sum(axis=0)
    sampled_rows = sorted(
        to_tuples(sample_documents(docs, mixture).select("doc_id", "rate", "copies"))
    )
    assert [rate for _, rate, _ in sampled_rows] == pytest.approx(
        (raked / token_counts).ravel(), rel=1e-3
    )
    assert (
        all(abs(copies - rate) < 1 for _, rate, copies in sampled_rows)
        and mixture.worst_miss <= 1e-4
    )


def test_reports_infeasible_target(spark, caplog):
    cells = [
        (1, "big", "en", 990),
        (2, "small", "en", 10),
        (3, "unwanted", "en", 500),
        (4, "small", None, None),
    ]
    docs = create_local_df(spark, cells, CELLS_SCHEMA)
    mixture = fit_mixture(
        docs, [MixtureTarget("source", {"big": 1, "small": 1})], budget_share=0.66
    )
    unseen_df = create_local_df(spark, [(5, "new", "en", 9)], CELLS_SCHEMA)
    rates_df = sample_documents(docs.union(unseen_df), mixture).select("doc_id", "rate")
    assert_rows_equal(rates_df, [(1, 0.5), (2, 1.0), (3, 0.0), (4, 1.0), (5, 0.0)])
    assert mixture.worst_miss > 0.9 and "missed" in caplog.text


def test_edge_case_sampling_is_independent_of_partitioning(odd_docs, odd_rows):
    enriched_df = with_mixing_columns(odd_docs)
    mixture = fit_mixture(
        enriched_df,
        [MixtureTarget("source"), MixtureTarget("lang"), MixtureTarget("topic")],
        budget_share=0.5,
    )
    sampled_df, resampled_df = (
        sample_documents(docs, mixture)
        for docs in (enriched_df, enriched_df.repartition(3))
    )
    assert_rows_equal(
        sampled_df.select("doc_id", "rate", "cell"),
        [(row[0], 0.5, "extra") for row in odd_rows],
    )
    assert_rows_equal(
        sampled_df.select("doc_id", "copies"), resampled_df.select("doc_id", "copies")
    )
