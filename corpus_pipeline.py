"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that fits any model it needs on its input documents. All stages
but the last return a subset of the input rows, unchanged and with all their columns, regardless of column names.

Stages use ``doc_id`` as the key. Rows with a null id cannot be traced or deduplicated, so the filtering stages drop
them. Rows that share an id are kept or dropped together until exact deduplication reduces them to one. Null text is
treated as empty, texts are never truncated, a null language or source is its own category, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, min_by, struct, to_json

from tripleloom.llm import mixing, packing
from tripleloom.llm.exact_dedup import find_exact_duplicates
from tripleloom.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from tripleloom.llm.near_dedup import find_near_duplicates
from tripleloom.llm.queries import read_table
from tripleloom.llm.recipe import (
    BUDGET_SHARE,
    EOS_TOKEN_ID,
    MIX_TARGETS,
    with_mixing_columns,
)
from tripleloom.llm.tokens import Vocabulary
from tripleloom.operators.sieve import Sieve
from tripleloom.session import apply_default_settings
from tripleloom.sources.scratch import materialize, save

MIN_LANGUAGE_SCORE = 0.5
# If no language model can compress a text at all, treat its language as unknown.
MAX_BITS_PER_BYTE = 8.0


def _drop_null_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_default_settings(spark)
    return docs.where("doc_id IS NOT NULL")


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return Sieve.of(
        materialize(
            rejected_df.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
        )
    ).drop(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match any language in the ``lang`` column."""
    docs = _drop_null_ids(spark, docs)
    rejected_df = identify_languages(docs, fit_language_model(docs)).where(
        (col("lang_pred") == UNDETERMINED)
        | (col("score") < MIN_LANGUAGE_SCORE)
        | (col("bits_per_byte") > MAX_BITS_PER_BYTE)
    )
    return _drop_rejected(docs, rejected_df)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id, and return at most one row per id."""
    valid_df = _drop_null_ids(spark, docs)
    id_stats_df = (
        find_exact_duplicates(docs)
        .groupBy("doc_id")
        .agg(count("*").alias("n"), expr("max(IF(kept, digest, NULL))"))
    )
    id_stats_df = materialize(
        id_stats_df.toDF("doc_id", "n_rows", "digest").where(
            "digest IS NULL OR n_rows > 1"
        )
    )
    unique_df = _drop_rejected(valid_df, id_stats_df)
    duplicate_ids_df = id_stats_df.where("digest IS NOT NULL")
    if duplicate_ids_df.isEmpty():
        return unique_df
    hashed_df = valid_df.selectExpr(
        "doc_id", "sha2(nvl(text, ''), 256) AS digest", "struct(*) AS row"
    )
    candidates_by_id = hashed_df.join(
        materialize(duplicate_ids_df), ["doc_id", "digest"], "left_semi"
    ).groupBy("doc_id")
    return unique_df.union(
        candidates_by_id.agg(min_by("row", to_json("row")).alias("row")).select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    docs = _drop_null_ids(spark, docs)
    return _drop_rejected(docs, find_near_duplicates(docs).where("NOT kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the recipe's token shares by source, language and topic."""
    input_df = _drop_null_ids(spark, docs).select(
        "doc_id", "text", "source", "lang", struct("*").alias("document")
    )
    enriched_df = with_mixing_columns(input_df)
    mixture = mixing.fit_mixture(enriched_df, MIX_TARGETS, BUDGET_SHARE)
    return (
        mixing.sample_documents(enriched_df, mixture)
        .where("copies > 0")
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids) for each document chunk.

    ``packing.assemble_sequences`` concatenates the chunks into padded sequences.
    """
    packed_df = packing.pack_chunks(
        packing.chunk_documents(docs, Vocabulary.load(EOS_TOKEN_ID))
    )
    return packed_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    saved_tables = []
    for _, stage in STAGES:
        saved_tables = [save(stage(spark, docs, sf_dir), spent=saved_tables)]
        docs = saved_tables[0].rows
    return docs
