"""Near-duplicate clustering using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents whose signatures match on an entire band share a *bucket* and become candidates. A candidate pair is pruned
as soon as the hashes compared so far make similarity sufficiently unlikely, and is otherwise verified on its full
shingle sets. Only connected components are needed, so already connected pairs are skipped and no bucket is capped:

1. Documents with identical word sequences are linked, and one representative moves on to the next step.
2. Each bucket member is compared with the bucket's pivot, its smallest id. This takes linear time and connects
   nearly every near-duplicate cluster, regardless of size.
3. Buckets that still span multiple components are resolved exactly. Members that share too few shingles with other
   components are dropped, which eliminates buckets caused only by boilerplate. The rest are compared across
   components in tiles of bounded size. An exact bound then filters out pairs just below the threshold that the
   signatures cannot distinguish from true matches, so few false positives are emitted.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    struct,
)

from tripleloom.llm.minhash import (
    HASHES_PER_BAND,
    SequentialTest,
    MinHasher,
    SimilarityConfig,
    difference_lower_bounds,
    parity_bitmap,
    split_words,
)
from tripleloom.llm.texts import text_bytes, iter_text_batches, append_columns
from tripleloom.operators.components import component_labels
from tripleloom.operators.relational import aggregate_by
from tripleloom.operators.sieve import Sieve
from tripleloom.session import run_concurrently
from tripleloom.sources.scratch import MaterializedTable, read_saved_tables, save

_PAIRS = "a bigint, b bigint"


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (id, size, digest, signature) for each text.

    ``size`` is the shingle count and ``digest`` is the SHA-256 of the normalized words. The MinHash ``signature`` is
    null if the text has no words.
    """
    hasher = MinHasher(similarity)

    def sketch_text(text: bytes) -> tuple[int, bytes, bytes | None]:
        words = split_words(text)
        hashes = similarity.shingle_hashes(words)
        return (
            len(hashes),
            hashlib.sha256(b" ".join(words)).digest(),
            hasher(hashes) if words else None,
        )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_batches(batches):
            sizes, digests, signatures = zip(*map(sketch_text, batch_texts))
            yield append_columns(
                batch,
                size=sizes,
                digest=digests,
                signature=pa.array(signatures, pa.binary()),
            )

    return texts.mapInArrow(
        sketch_partition, "id bigint, size bigint, digest binary, signature binary"
    )


def _bucket_members(
    originals: DataFrame, similarity: SimilarityConfig
) -> MaterializedTable:
    """Return (bucket, band, id, pivot) for every LSH bucket member except the pivot, the bucket's smallest id."""
    width = HASHES_PER_BAND
    bands = originals.selectExpr(
        "*", f"explode(sequence(0, {similarity.n_hashes // width - 1})) AS band"
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket",
        "band",
        "id",
    )
    pivots = save(
        bands.groupBy("bucket")
        .agg(F.min("id").alias("pivot"), count("*").alias("n"))
        .where("n > 1")
    )
    # Most buckets are singletons. Filter them out before the join to avoid shuffling their rows again.
    with Sieve.of(pivots.rows.select("bucket")) as bucket_filter:
        return save(
            bucket_filter.narrow(bands)
            .join(pivots.rows.drop("n"), "bucket")
            .where("id != pivot"),
            spent=[pivots],
        )


def _pivot_candidate_pairs(
    members: DataFrame, originals: DataFrame, pruner: SequentialTest
) -> DataFrame:
    def prune_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = _signature_matrix(
                pa.concat_arrays([batch["of_a"], batch["of_b"]])
            )
            indices = np.arange(len(batch))
            yield batch.select(["a", "b"]).take(
                pruner.survivors(signatures, indices, indices + len(batch))[0]
            )

    pairs = aggregate_by(members.selectExpr("pivot AS a", "id AS b"), ["a", "b"])
    signatures = originals.select("id", "signature")
    pairs_with_signatures = pairs.join(signatures.toDF("b", "of_b"), "b").join(
        signatures.toDF("a", "of_a"), "a"
    )
    return pairs_with_signatures.mapInArrow(prune_pairs, _PAIRS)


def _verify(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> MaterializedTable:
    """Return the (a, b) pairs whose exact Jaccard similarity meets the threshold. Shuffles only candidate texts."""

    def is_similar(left_text: bytes, right_text: bytes) -> bool:
        left = similarity.shingles(split_words(left_text))
        right = similarity.shingles(split_words(right_text))
        return bool(left) and similarity.is_reached(
            len(left & right), len(left), len(right)
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_mask = [
                is_similar(left.as_py(), right.as_py())
                for left, right in zip(batch["of_a"], batch["of_b"])
            ]
            yield batch.select(["a", "b"]).filter(keep_mask)

    pairs = save(candidates)
    if not pairs.count:
        return pairs
    with Sieve.of(pairs.rows.selectExpr("stack(2, a, b) AS id")) as id_filter:
        candidate_texts = save(id_filter.pick(texts))
    pairs_with_texts = pairs.rows.join(
        candidate_texts.rows.toDF("b", "of_b"), "b"
    ).join(candidate_texts.rows.toDF("a", "of_a"), "a")
    return save(
        pairs_with_texts.mapInArrow(verify_pairs, _PAIRS),
        spent=[pairs, candidate_texts],
    )


def _with_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the representative id of the connected component containing each row's ``id``."""
    labels = component_labels(edges.selectExpr("stack(2, a, b, b, a) AS (v, w)")).toDF(
        "id", "label"
    )
    return rows.join(labels, "id", "left").select(
        *rows.columns, coalesce("label", "id").alias("component")
    )


def _filter_cross_component(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component."""
    key_flags = aggregate_by(
        rows, [key], (F.min("component") != F.max("component")).alias("spans")
    )
    return rows.join(key_flags.where("spans"), key, "left_semi")


def _find_linkable_documents(
    unresolved: DataFrame,
    originals: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> MaterializedTable:
    """Return (id, size, reach, signature, parity) for documents that could match a document in another component.

    ``reach`` counts the document's shingles that also occur in other components, so it is an upper bound on the
    overlap with any single document there. It must be large enough to meet the similarity threshold.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_batches(batches):
            hashes = [
                similarity.shingle_hashes(split_words(text)) for text in batch_texts
            ]
            shingle_lists = pa.array(
                [doc_hashes.view(np.int64) for doc_hashes in hashes],
                pa.list_(pa.int64()),
            )
            yield append_columns(
                batch,
                shingles=shingle_lists,
                parity=[parity_bitmap(doc_hashes) for doc_hashes in hashes],
            )

    documents = save(unresolved.select("id", "component").distinct())
    with Sieve.of(documents.rows.select("id")) as id_filter:
        candidate_texts = id_filter.narrow(texts).join(documents.rows, "id")
        schema = "id bigint, component bigint, shingles array<bigint>, parity binary"
        shingle_sets = save(
            candidate_texts.mapInArrow(compute_shingles, schema), spent=[documents]
        )
    shingles = shingle_sets.rows.select(
        "id", "component", explode("shingles").alias("shingle")
    )
    overlap_bounds = (
        _filter_cross_component(shingles, "shingle")
        .groupBy("id")
        .agg(count("*").alias("reach"))
    )
    linkable = originals.join(overlap_bounds, "id").where(
        100 * col("reach") >= similarity.percent * col("size")
    )
    return save(
        linkable.join(shingle_sets.rows, "id").select(
            "id", "size", "reach", "signature", "parity"
        ),
        spent=[shingle_sets],
    )


def _build_tiles(members: DataFrame, linkable: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into blocks of about ``tile_size`` members and pair the blocks into tiles.

    Returns (bucket, band, x, y, members), where ``members`` holds the members of blocks x and y. A bucket's largest
    component is assigned the last blocks, which are never paired with each other. The cost therefore stays linear
    for a large near-duplicate cluster that shares its bucket with a few unrelated documents.
    """
    members = members.join(linkable.select("id"), "id", "left_semi")
    block_counts = (
        aggregate_by(
            members.groupBy("bucket", "component").agg(count("*").alias("n")),
            ["bucket"],
            F.sum("n").alias("n"),
            F.max(struct("n", "component")).alias("largest"),
        )
        .where("n > largest.n")
        .selectExpr(
            "bucket",
            "largest.component AS main",
            f"ceil((n - largest.n) / {tile_size}) AS n_other",
            f"ceil(largest.n / {tile_size}) AS n_main",
        )
    )
    block_expr = "IF(component = main, n_other + pmod(hash(id), n_main), pmod(hash(id), n_other))"
    return (
        members.join(block_counts, "bucket")
        .join(linkable, "id")
        .selectExpr(
            "bucket",
            "band",
            f"struct(id, component, {block_expr} AS block, size, reach, signature, parity) AS member",
            "explode(sequence(0, IF(component = main, n_other, n_other + n_main) - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(member.block, partner) AS x",
            "greatest(member.block, partner) AS y",
        )
        .groupBy("bucket", "band", "x", "y")
        .agg(collect_list("member").alias("members"))
    )


def _tile_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, pruner: SequentialTest
) -> DataFrame:
    def prune_tile(members: pa.StructArray, band: int, x: int, y: int) -> np.ndarray:
        *numeric_columns, signatures, bitmaps = members.flatten()
        ids, components, blocks, sizes, overlap_bounds = (
            column.to_numpy() for column in numeric_columns
        )
        left = np.flatnonzero(blocks == x)[:, None]
        right = np.flatnonzero(blocks == y)
        is_cross_component = (
            components[left] < components[right]
            if x == y
            else components[left] != components[right]
        )
        can_match = similarity.is_reached(
            np.minimum(overlap_bounds[left], overlap_bounds[right]),
            sizes[left],
            sizes[right],
        )
        row_idx, col_idx = np.nonzero(is_cross_component & can_match)
        signatures = _signature_matrix(signatures)
        left, right = pruner.survivors(signatures, left[row_idx, 0], right[col_idx])
        # A pair appears in every band it shares, so deduplicate by emitting it only for the first.
        earlier_bands = signatures.view(np.uint64)[:, :band]
        is_first_band = ~(earlier_bands[left] == earlier_bands[right]).any(axis=1)
        left = left[is_first_band]
        right = right[is_first_band]
        pairs = np.stack([ids[left], ids[right]])
        if not left.size:
            return pairs
        max_overlap = (
            sizes[left]
            + sizes[right]
            - difference_lower_bounds(bitmaps.to_pylist(), left, right)
        ) // 2
        return pairs[:, similarity.is_reached(max_overlap, sizes[left], sizes[right])]

    def prune_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, tile_coords in zip(
                batch["members"], batch.select(["band", "x", "y"]).to_pylist()
            ):
                a, b = prune_tile(members.values, **tile_coords)
                if a.size:
                    yield pa.record_batch({"a": a, "b": b})

    return tiles.mapInArrow(prune_tiles, _PAIRS)


def _links(
    originals: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> list[MaterializedTable]:
    """Return tables of verified (a, b) edges that yield the same components as all similar pairs sharing a bucket."""
    pruner = SequentialTest(similarity)
    members = _bucket_members(originals, similarity)
    pivot_edges = _verify(
        _pivot_candidate_pairs(members.rows, originals, pruner), texts, similarity
    )
    members = save(
        _with_components(members.rows.drop("pivot"), pivot_edges.rows), spent=[members]
    )
    unresolved = save(_filter_cross_component(members.rows, "bucket"), spent=[members])
    if not unresolved.count:
        return [pivot_edges]

    linkable = _find_linkable_documents(unresolved.rows, originals, texts, similarity)
    tiles = _build_tiles(unresolved.rows, linkable.rows, tile_size)
    cross_component_edges = _verify(
        _tile_candidate_pairs(tiles, similarity, pruner), texts, similarity
    )
    unresolved.discard()
    linkable.discard()
    return [pivot_edges, cross_component_edges]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    Texts are compared in full, regardless of length. ``component_id`` is the smallest id in the document's connected
    component of the similarity graph, and the document with that id is ``kept``. Texts that are null or have no
    words match nothing. Rows with a null id cannot be linked and are kept with a null ``component_id``. Rows that
    share an id are treated as one document and get the same ``component_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long").alias("id"), text_bytes())
    sketches = save(_compute_signatures(texts, similarity))
    valid_docs = sketches.rows.where("id IS NOT NULL AND size > 0")
    originals = save(
        valid_docs.groupBy("digest")
        .agg(expr("min(struct(id, size, signature)) AS first"))
        .select("digest", "first.*")
    )
    digest_pairs = valid_docs.selectExpr("digest", "id AS b").join(
        originals.rows.selectExpr("digest", "id AS a"), "digest"
    )
    exact_edges, near_edge_tables = run_concurrently(
        docs.sparkSession,
        lambda: save(digest_pairs.where("a != b").select("a", "b")),
        lambda: _links(originals.rows, texts, similarity, tile_size),
    )

    edge_tables = [exact_edges, *near_edge_tables]
    labelled = _with_components(
        sketches.rows.select("id", "size"), read_saved_tables(edge_tables)
    )
    labelled = save(labelled, spent=[sketches, originals, *edge_tables]).rows
    component_ids = aggregate_by(
        labelled, ["component"], F.min("id").alias("component_id")
    )
    return labelled.join(component_ids, "component", "left").selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "component_id",
        "id <=> component_id AS kept",
    )
