"""Find near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

Documents with identical words are grouped up front. Those with too much weight in shingles unique to
them cannot reach the threshold and are pruned. The rest are hashed by consistent weighted sampling, and
candidates that share an LSH band are verified on their exact weights: first within blocks, then across
blocks that may still contain a match. Buckets are not capped, and no task emits more than one row per document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, nullif, struct, xxhash64

from storepulse.llm import linking
from storepulse.llm.batches import concat_ranges, broadcast_model, unpack_binary
from storepulse.llm.sampling import WeightedSampler
from storepulse.llm.tfidf import TfidfWeighting, compute_tfidf_vectors
from storepulse.operators.graph import label_connected_components
from storepulse.operators.keyed import first_row_per_key, join_aggregated
from storepulse.session import ScratchStore, materialize

# Weights are float32, and rounding error must not reject a pair exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6
# Every document counts as at least this many shingles towards a block's capacity.
MIN_LOAD = 1024
ANCHOR_FRACTION = 1 / 8


@dataclass(frozen=True)
class Options:
    """Similarity and partitioning settings for near-duplicate detection.

    With 24 bands of 5 samples, the false negative rate is 1 in 14,000 at similarity 0.8, and 1 in
    two billion at 0.9. ``chunk_bytes`` and ``block_shingles`` only limit per-task memory.
    """

    threshold: float = 0.8
    weighting: TfidfWeighting = TfidfWeighting()
    bands: int = 24
    rows: int = 5
    chunk_bytes: int = 8 << 20
    block_shingles: int = 1 << 20


def _compute_lsh_buckets(vectors: DataFrame, options: Options) -> DataFrame:
    """Compute each document's LSH ``buckets`` and ``load``, then deduplicate by fingerprint."""
    sampler_broadcast = broadcast_model(
        vectors.sparkSession, WeightedSampler.draw(options.bands, options.rows)
    )

    def compute_buckets(vector: dict) -> np.ndarray:
        shingles = np.frombuffer(vector["shingles"], np.uint64)
        weights = np.frombuffer(vector["weights"], np.float32)
        # Collapse the shingles unique to this document into one element, which preserves all similarities.
        unique_shingle = np.frombuffer(vector["fingerprint"], np.uint64, 1)
        unique_weight = max(
            vector["total"] - weights.sum(dtype=float), ROUNDING_TOLERANCE
        )
        return sampler_broadcast.value.buckets(
            np.append(shingles, unique_shingle), np.append(weights, unique_weight)
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [
                compute_buckets(vector.as_py()) for vector in batch.to_struct_array()
            ]
            keys = batch.select(["id", "fingerprint", "load"])
            yield keys.append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))

    vectors_with_load = vectors.withColumn(
        "load", expr(f"greatest(length(shingles) DIV 8, {MIN_LOAD})")
    )
    signatures = vectors_with_load.mapInArrow(
        hash_batches,
        "id BIGINT, fingerprint BINARY, load BIGINT, buckets ARRAY<BIGINT>",
    )
    return first_row_per_key(signatures, ["fingerprint"], ["id"]).drop("fingerprint")


def _build_jaccard_verifier(
    vectors: pa.Table, threshold: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate that tests whether a row's weighted Jaccard similarity to each candidate meets ``threshold``."""
    vocabulary, columns = np.unique(
        unpack_binary(vectors["shingles"], np.uint64), return_inverse=True
    )
    weights = unpack_binary(vectors["weights"], np.float32)
    totals = vectors["total"].to_numpy()
    lengths = (
        pc.binary_length(vectors["weights"]).to_numpy().astype(int) // weights.itemsize
    )
    starts = np.cumsum(lengths) - lengths
    shared_totals = np.add.reduceat(weights, starts, dtype=float)
    dense_row = np.zeros(len(vocabulary), np.float32)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        # sum(min) + sum(max) equals the sum of both totals, so the threshold becomes a lower bound on sum(min).
        min_overlap = (totals[row] + totals[candidates]) * threshold / (1 + threshold)
        is_match = (
            np.minimum(shared_totals[row], shared_totals[candidates]) >= min_overlap
        )
        if is_match.any():
            row_slice = slice(starts[row], starts[row] + lengths[row])
            candidate_lengths = lengths[candidates[is_match]]
            entry_indices = concat_ranges(
                starts[candidates[is_match]], candidate_lengths
            )
            dense_row[columns[row_slice]] = weights[row_slice]
            minima = np.minimum(
                dense_row[columns[entry_indices]], weights[entry_indices]
            )
            dense_row[columns[row_slice]] = 0
            is_match[is_match.copy()] = (
                np.add.reduceat(
                    minima,
                    np.cumsum(candidate_lengths) - candidate_lengths,
                    dtype=float,
                )
                >= min_overlap[is_match]
            )
        return is_match

    return is_similar


def _link_block(block: pa.Table, threshold: float) -> pa.Table:
    """Label each document with the ``root`` of its connected component in the block, preferring a hub.

    A document is ``anchored`` if its root is a hub whose component covers at least ``ANCHOR_FRACTION``
    of the block. Hubs with smaller components stay in the original pool with the remaining documents.
    """
    block = block.sort_by([("hub", "descending"), ("id", "ascending")])
    roots = linking.find_local_components(
        len(block), _build_jaccard_verifier(block, threshold)
    )
    block_with_roots = block.select(
        ["id", "pool", "load", "block", "seat"]
    ).append_column("root", block["id"].take(roots))
    is_anchor = block["hub"].to_numpy() & (
        np.bincount(roots, minlength=len(block)) >= ANCHOR_FRACTION * len(block)
    )
    return block_with_roots.append_column("anchored", pa.array(is_anchor[roots]))


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges between the roots of similar documents that were not already compared within a block."""
    is_similar = _build_jaccard_verifier(tile, threshold)
    roots, original_blocks, blocks = (
        tile[name].to_numpy() for name in ("root", "seat", "block")
    )
    is_diagonal_tile = tile["low"][0] == tile["high"][0]

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = roots[candidates] == roots[row]
        needs_comparison = (
            ~is_match
            & (original_blocks[candidates] != original_blocks[row])
            & (is_diagonal_tile | (blocks[candidates] != blocks[row]))
        )
        is_match[needs_comparison] = is_similar(row, candidates[needs_comparison])
        return is_match

    edges = np.unique(
        np.stack([roots, roots[linking.find_local_components(len(tile), is_linked)]]),
        axis=1,
    )
    return pa.table(
        list(np.ascontiguousarray(edges[:, edges[0] != edges[1]])), names=["a", "b"]
    )


def _find_similarity_edges(
    vectors: DataFrame, options: Options, scratch: ScratchStore
) -> DataFrame:
    """Return verified edges ``(a, b)`` that span the components formed by similar pairs in shared buckets."""
    threshold = options.threshold - ROUNDING_TOLERANCE
    signatures = scratch.keep(_compute_lsh_buckets(vectors, options))
    bucket_members = scratch.keep(
        linking.find_shared_buckets(
            signatures.select("id", "load", explode("buckets").alias("bucket"))
        )
    )
    blocks = linking.assign_blocks(
        scratch.keep(linking.assign_pools(bucket_members, col("load"))),
        options.block_shingles,
    )
    block_groups = linking.replicate_hubs(blocks).join(vectors, "id").groupBy("seat")
    schema = "id BIGINT, pool BIGINT, load BIGINT, block BIGINT, seat BIGINT, root BIGINT, anchored BOOLEAN"
    items_with_roots = scratch.keep(
        block_groups.applyInArrow(lambda block: _link_block(block, threshold), schema)
    )
    reassigned_blocks = scratch.keep(
        linking.reassign_blocks_by_hub(
            items_with_roots.filter("seat = block"), options.block_shingles
        )
    )
    tiles = (
        linking.assign_tiles(
            bucket_members, reassigned_blocks, settled=["root", "seat"]
        )
        .join(vectors, "id")
        .groupBy("low", "high")
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: _link_tile(tile, threshold), "a BIGINT, b BIGINT"
    )
    return tile_edges.union(items_with_roots.select("id", "root"))


def find_duplicate_clusters(
    documents: DataFrame, options: Options = Options()
) -> DataFrame:
    """Cluster near-duplicate ``documents`` (doc_id, text), returning ``class_id`` and ``kept`` for each id.

    A cluster is a connected component of pairs at or above the threshold. Its ``class_id`` is its
    smallest id, which is the document kept. A text shorter than a shingle counts as one shingle. Texts
    without words are duplicates only if they are identical. Rows that share an id are treated as one
    document, which can match through any of their texts. Rows with a null id are ignored.
    """
    with linking.workspace(documents.sparkSession) as scratch:
        vectors = compute_tfidf_vectors(
            documents,
            options.weighting,
            options.threshold - ROUNDING_TOLERANCE,
            options.chunk_bytes,
        )
        vectors = scratch.keep(vectors.withColumnRenamed("doc_id", "id"))
        canonical_ids = vectors.groupBy("fingerprint").agg(
            F.min("id").alias("original"), F.max("id").alias("largest")
        )
        exact_duplicate_edges = join_aggregated(
            vectors, canonical_ids.filter("original < largest"), "fingerprint"
        ).select("id", "original")
        edges = _find_similarity_edges(
            vectors.filter("length(shingles) > 0"), options, scratch
        ).union(exact_duplicate_edges)
        clusters = vectors.select(col("id").alias("node")).distinct()
        clusters = clusters.join(
            label_connected_components(edges, scratch), "node", "left"
        )
        return materialize(
            clusters.selectExpr(
                "node AS doc_id",
                "coalesce(label, node) AS class_id",
                "label IS NULL AS kept",
            )
        )


def drop_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop the ``documents`` that ``clusters`` marks as not kept, then deduplicate the rest by id and text."""
    hashed_documents = documents.select(
        "doc_id",
        xxhash64(nullif("text", lit(""))).alias("hash"),
        struct("*").alias("row"),
    )
    retained_documents = hashed_documents.join(
        clusters.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )
    return first_row_per_key(retained_documents, ["doc_id", "hash"], ["hash"]).select(
        "row.*"
    )
