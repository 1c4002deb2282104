"""Predefined corpus queries. Each takes a session and a directory with ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from tripleloom.llm import mixing, packing, training_order, warc
from tripleloom.llm.exact_dedup import find_exact_duplicates
from tripleloom.llm.language_id import fit_language_model, identify_languages
from tripleloom.llm.minhash import SimilarityConfig
from tripleloom.llm.near_dedup import find_near_duplicates
from tripleloom.llm.quality_classifier import fit_quality_classifier, score_quality
from tripleloom.llm.quality_rules import apply_quality_rules
from tripleloom.llm.recipe import (
    BUDGET_SHARE,
    EOS_TOKEN_ID,
    MIX_TARGETS,
    with_mixing_columns,
)
from tripleloom.llm.tokens import Vocabulary
from tripleloom.session import apply_default_settings
from tripleloom.sources import files
from tripleloom.sources.scratch import materialize, new_scratch_path

MIN_QUALITY_SCORE = 0.3
SHUFFLE_KEY = "epoch-0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_default_settings(spark).read.parquet(
        files.join(str(data_dir), f"{name}.parquet")
    )


def held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set, excluded from training and used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, marking the largest id among identical texts as kept.

    Returns (doc_id, keep_id, group_size, kept, text_sha256) per document.
    """
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalize the archives, and read them back.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to) per page.
    """
    records = warc.plan_records(read_table(spark, data_dir, "pages"))
    output_dir = new_scratch_path(spark, "seekable")
    report = warc.normalize_archives(
        warc.write_archives(records, new_scratch_path(spark, "archives")), output_dir
    )
    if corrupt_archive := report.where("defect IS NOT NULL").first():
        raise RuntimeError(
            f"{corrupt_archive.source} is damaged: {corrupt_archive.defect}"
        )
    return warc.extract_pages(warc.read_records(warc.read_index(spark, output_dir)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a quality classifier trained on the labels outside the holdout set.

    Returns (doc_id, held_out, score, predicted) per document.
    """
    docs = read_table(spark, data_dir, "documents")
    network = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").where(~held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, ``base_failed``, ``kept``, and the signals that are outliers in its group."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training shards and read their sequences back.

    Returns (slot, shard_no, byte_offset, sequence_no, n_tokens, ids_crc32) per sequence.
    """
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "shards")
    order = training_order.write_training_order(
        docs,
        output_dir,
        Vocabulary.load(EOS_TOKEN_ID),
        SHUFFLE_KEY,
        block=training_order.storage_order_key(docs),
    )
    return training_order.read_sequences(spark, order).selectExpr(
        "slot",
        "shard_no",
        "byte_offset",
        "sequence_no",
        "n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share at least 80% of their two-word shingles.

    Returns (doc_id, n_shingles, component_id, kept) per document.
    """
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to the recipe's data mixture.

    Returns (doc_id, source, lang, topic, n_tokens, rate, copies) per document.
    """
    docs = with_mixing_columns(read_table(spark, data_dir, "documents"))
    doc_metadata = materialize(
        docs.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return mixing.sample_documents(
        doc_metadata, mixing.fit_mixture(doc_metadata, MIX_TARGETS, BUDGET_SHARE)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify languages with a model trained on the documents outside the holdout set.

    Returns (doc_id, held_out, lang_pred, score, bits_per_byte) per document.
    """
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk documents and pack the chunks into 2048-token sequences.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) per chunk.
    """
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load(EOS_TOKEN_ID)
    )
    return packing.pack_chunks(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )
