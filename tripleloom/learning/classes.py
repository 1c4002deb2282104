"""Predict the classes of resources from the predicates they use, with Bernoulli naive Bayes.

A feature is a predicate together with its direction. The model is a sparse table with one row per observed
(feature, class) pair, so training is one aggregation, prediction is a join, and there is no limit on the number of
classes or predicates. Each distinct feature set is scored only once.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    lit,
    log,
    md5,
    size,
    sort_array,
    when,
)

from tripleloom.graph import Graph
from tripleloom.operators.relational import aggregate_by
from tripleloom.sources.scratch import materialize
from tripleloom.sources.tables import Table, TableFolder

logger = logging.getLogger(__name__)

CLASS_WEIGHTS = Table(
    "class_weights", "cls string, n_resources bigint, base double, per_feature double"
)
FEATURE_WEIGHTS = Table("feature_weights", "feature string, cls string, lift double")
PREDICTIONS = Table(
    "predictions",
    "uri string, split string, classes array<string>, predicted_cls string",
)
EVALUATION = Table(
    "evaluation",
    "n_test bigint, accuracy double, baseline_accuracy double",
    format="json",
)

_SMOOTHING = 0.05


def build_examples(graph: Graph) -> DataFrame:
    """Return (uri, features, classes, split) for every resource with a link or literal.

    Typed resources are split by a hash of their URI: 3/16 go to ``test`` and the rest to ``train``.
    """
    graph = graph.ignoring_repeats()
    outgoing = graph.rows.where(~graph.is_type).select(
        col("s").alias("uri"), concat(lit("out "), "p")
    )
    incoming = graph.links().select("o", concat(lit("in "), "p"))
    features_and_labels = (
        outgoing.union(incoming)
        .toDF("uri", "feature")
        .unionByName(graph.types(), allowMissingColumns=True)
    )
    resources = aggregate_by(
        features_and_labels,
        ["uri"],
        sort_array(collect_set("feature")).alias("features"),
        collect_set("cls").alias("classes"),
    )
    split = (
        when(size("classes") == 0, "untyped")
        .when(md5("uri") < "3", "test")
        .otherwise("train")
    )
    return resources.where(size("features") > 0).withColumn("split", split)


def train(folder: TableFolder, examples: DataFrame) -> None:
    """Fit the model on (features, classes) rows and save it. A resource counts as an example of each of its classes.

    A class's score is ``base``, plus ``per_feature`` for each feature present, plus the ``lift`` of each present
    feature that co-occurred with the class in training.
    """
    example_counts = (
        examples.groupBy("features", "classes")
        .count()
        .withColumn("cls", explode("classes"))
    )
    # Append a null feature to compute per-class totals in the same aggregation.
    counts = materialize(
        example_counts.selectExpr(
            "cls", "count", "explode(array_append(features, string(NULL))) AS feature"
        )
        .groupBy("cls", "feature")
        .agg(F.sum("count").alias("n"))
    )
    feature_counts = counts.where("feature IS NOT NULL")
    class_counts = counts.where("feature IS NULL").select(
        "cls", col("n").alias("n_resources")
    )

    def smoothed_log_prob(n: Column) -> Column:
        return log((n + _SMOOTHING) / (col("n_resources") + 2 * _SMOOTHING))

    log_present = smoothed_log_prob(col("n"))
    log_absent = smoothed_log_prob(col("n_resources") - col("n"))
    log_unseen_present = smoothed_log_prob(lit(0))
    log_unseen_absent = smoothed_log_prob(col("n_resources"))
    n_features = feature_counts.agg(count_distinct("feature")).scalar()
    feature_stats = feature_counts.join(class_counts, "cls")
    class_stats = feature_stats.groupBy("cls", "n_resources").agg(
        F.sum(log_absent - log_unseen_absent).alias("all_absent")
    )
    base_score = log("n_resources") + col("all_absent") + n_features * log_unseen_absent
    folder.write(
        CLASS_WEIGHTS,
        class_stats.withColumns(
            {"base": base_score, "per_feature": log_unseen_present - log_unseen_absent}
        ),
    )
    folder.write(
        FEATURE_WEIGHTS,
        feature_stats.withColumn(
            "lift", log_present - log_absent - log_unseen_present + log_unseen_absent
        ),
    )


def _most_frequent_class(folder: TableFolder) -> Column:
    return (
        folder.read(CLASS_WEIGHTS)
        .agg(expr("min(struct(-n_resources, cls)).cls"))
        .scalar()
    )


def predict(folder: TableFolder, resources: DataFrame) -> DataFrame:
    """Add ``predicted_cls`` to rows with ``features``, using the most frequent class if all features are unseen."""
    top_class = expr(
        "min(struct(-round(base + per_feature * size(features) + lift, 9), cls)).cls AS likeliest"
    )
    scores = (
        resources.select("features")
        .distinct()
        .withColumn("feature", explode("features"))
        .join(folder.read(FEATURE_WEIGHTS), "feature")
        .groupBy("features", "cls")
        .agg(F.sum("lift").alias("lift"))
        .join(folder.read(CLASS_WEIGHTS), "cls")
    )
    predictions = resources.join(
        materialize(aggregate_by(scores, ["features"], top_class)), "features", "left"
    )
    predicted_cls = coalesce("likeliest", _most_frequent_class(folder))
    return predictions.select(*resources.columns, predicted_cls.alias("predicted_cls"))


def train_and_predict_classes(folder: TableFolder, graph: Graph) -> DataFrame:
    """Train the model, predict a class for every resource, write ``EVALUATION`` and return ``PREDICTIONS``."""
    resources = materialize(build_examples(graph))
    train(folder, resources.where("split = 'train'"))
    predictions = folder.write(PREDICTIONS, predict(folder, resources))

    test_predictions = predictions.where("split = 'test'").withColumn(
        "commonest", _most_frequent_class(folder)
    )
    evaluation = test_predictions.selectExpr(
        "count(*) AS n_test",
        "avg(int(array_contains(classes, predicted_cls))) AS accuracy",
        "avg(int(array_contains(classes, commonest))) AS baseline_accuracy",
    )
    logger.info(
        "class suggestions: %s", folder.write(EVALUATION, evaluation).first().asDict()
    )
    return predictions
