"""Find near-duplicate embeddings with cross-polytope LSH and exact cosine similarity verification.

Only ids are shuffled by bucket. Vectors are joined to the tiles that need them, and each tile compares all
its pairs in one matrix product and emits only a count and an edge per vector. Vectors within half the
threshold angle of the same hub are within the full angle of each other, so large duplicate clusters are
counted without pairwise comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, size, xxhash64

from storepulse.llm import linking
from storepulse.llm.batches import broadcast_model
from storepulse.llm.polytope import MIN_WIDTH, CrossPolytopeHash, padded_width
from storepulse.llm.words import combine_hashes
from storepulse.operators.graph import label_connected_components
from storepulse.operators.keyed import first_row_per_key, join_aggregated
from storepulse.session import ScratchStore, materialize

# Prevents rounding error from adding a vector to a clique when it is just outside the radius.
MARGIN = 1e-12
# Most pools are two vectors that collided by chance. Batch them to about this size, as the
# per-call overhead exceeds the cost of such a small matrix product.
BUNDLE = 64


@dataclass(frozen=True)
class Options:
    """Settings for embedding deduplication.

    Pairs are linked if their cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall``.
    """

    threshold: float = 0.93
    recall: float = 0.999
    block_vectors: int = 1024


def _normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite, nonzero vectors, and those vectors L2-normalized in double precision.

    All vectors must have the same dimension.
    """
    vectors = np.array(pc.list_flatten(embeddings), float).reshape(len(embeddings), -1)
    max_abs = np.abs(vectors).max(axis=1)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    scaled = vectors[is_valid] / max_abs[is_valid, None]
    return is_valid, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _assign_probe_buckets(vectors: DataFrame, options: Options) -> DataFrame:
    """Return an (id, bucket) row for each bucket a vector probes. Buckets never span labels or dimensions."""
    group_counts = vectors.groupBy("label", "dimension").count()
    width = expr(
        f"greatest({MIN_WIDTH}, shiftleft(1L, length(bin(dimension - 1))))"
    ).alias("width")
    hashers_by_width = {
        width: CrossPolytopeHash.tuned(width, count, options.threshold, options.recall)
        for width, count in group_counts.groupBy(width).max("count").collect()
    }
    hashers_broadcast = broadcast_model(vectors.sparkSession, hashers_by_width)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in batch["dimension"].unique():
                dimension_batch = batch.filter(pc.equal(batch["dimension"], dimension))
                is_valid, unit_vectors = _normalize_vectors(
                    dimension_batch["embedding"]
                )
                if len(unit_vectors):
                    cells = hashers_broadcast.value[
                        padded_width(dimension.as_py())
                    ].cells(unit_vectors)
                    space_hashes = (
                        dimension_batch["space"]
                        .to_numpy()
                        .view(np.uint64)[is_valid, None, None]
                    )
                    buckets = combine_hashes(
                        [
                            cells,
                            space_hashes,
                            np.arange(cells.shape[1], dtype=np.uint64)[:, None],
                        ]
                    )
                    ids = (
                        dimension_batch["id"].to_numpy()[is_valid].repeat(cells[0].size)
                    )
                    yield pa.record_batch(
                        {"id": ids, "bucket": buckets.view(np.int64).ravel()}
                    )

    keyed_vectors = vectors.select(
        "id", "dimension", "embedding", xxhash64("label", "dimension").alias("space")
    )
    return keyed_vectors.mapInArrow(hash_batches, "id BIGINT, bucket BIGINT")


def _assign_cliques(block: pa.Table, threshold: float) -> pa.Table:
    """Assign each vector to the first hub within half the threshold angle, if any.

    Hubs replicated from other blocks are not assigned here.
    """
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    is_hub = block["hub"].to_numpy()
    unit_vectors = _normalize_vectors(block["embedding"])[1]
    is_near_hub = (
        unit_vectors @ unit_vectors[is_hub].T >= np.sqrt((1 + threshold) / 2) + MARGIN
    )
    member_indices, hub_indices = np.nonzero(
        is_near_hub & pc.equal(block["seat"], block["block"]).to_numpy()[:, None]
    )
    member_indices, first_matches = np.unique(member_indices, return_index=True)
    return pa.table(
        {"id": ids[member_indices], "hub_id": ids[is_hub][hub_indices[first_matches]]}
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the local component root and edge count of each linked vector in a tile, excluding edges within a clique."""
    ids, roots, blocks = (tile[name].to_numpy() for name in ("id", "root", "block"))
    unit_vectors = _normalize_vectors(tile["embedding"])[1]
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(low_rows, high_rows)] = (
        unit_vectors[low_rows] @ unit_vectors[high_rows].T >= threshold
    ) & (roots[low_rows, None] != roots[high_rows])
    adjacency |= adjacency.T
    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    root_rows = linked_rows[
        linking.find_local_components(
            len(linked_rows),
            lambda row, candidates: adjacency[
                linked_rows[row], linked_rows[candidates]
            ],
        )
    ]
    return pa.table(
        {
            "id": ids[linked_rows],
            "root": ids[root_rows],
            "n_links": adjacency[linked_rows].sum(axis=1),
        }
    )


def _find_similarity_edges(
    vectors: DataFrame, options: Options, scratch: ScratchStore
) -> DataFrame:
    """Return edges (id, root, n_links) that span the components. Summing ``n_links`` by id gives each vector's degree."""
    threshold = options.threshold
    bucket_members = scratch.keep(
        linking.find_shared_buckets(
            bucket_entries := scratch.keep(_assign_probe_buckets(vectors, options))
        )
    )
    scratch.release(bucket_entries)
    pooled_items, metrics = scratch.keep_measured(
        linking.assign_pools(bucket_members, lit(1)), items=F.count("*")
    )
    batched_items = pooled_items.withColumn(
        "pool", col("pool") % (metrics["items"] // BUNDLE + 1)
    )
    blocks = scratch.keep(linking.assign_blocks(batched_items, options.block_vectors))

    large_pool_blocks = (
        linking.replicate_hubs(blocks.filter("parts > 1"))
        .join(vectors, "id")
        .groupBy("seat", "label", "dimension")
    )
    cliques = large_pool_blocks.applyInArrow(
        lambda block: _assign_cliques(block, threshold), "id BIGINT, hub_id BIGINT"
    )
    cliques = scratch.keep(cliques)
    clique_edges = join_aggregated(
        cliques, cliques.groupBy("hub_id").count(), "hub_id"
    ).selectExpr("id", "hub_id", "count - 1")

    items_with_roots = blocks.join(cliques, "id", "left").selectExpr(
        "*", "nvl(hub_id, id) root", "hub_id IS NOT NULL anchored"
    )
    reassigned_blocks = scratch.keep(
        linking.reassign_blocks_by_hub(items_with_roots, options.block_vectors)
    )
    tiles = linking.assign_tiles(
        bucket_members, reassigned_blocks, settled=["root"]
    ).join(vectors, "id")
    tile_edges = tiles.groupBy("low", "high", "label", "dimension").applyInArrow(
        lambda tile: _link_tile(tile, threshold),
        "id BIGINT, root BIGINT, n_links BIGINT",
    )
    return scratch.keep(tile_edges.union(clique_edges))


def find_duplicate_components(
    embeddings: DataFrame, options: Options = Options()
) -> DataFrame:
    """Group ``embeddings`` (vec_id, embedding, label) into connected components of near duplicates.

    Vectors are linked if they share a label and dimension and their cosine similarity meets the threshold.

    Returns one row per vec_id with ``n_links``, the number of directly linked vectors; ``component_id``,
    the smallest id in its component; and ``kept``, whether the two ids are equal. A vector is never
    linked if it or its label is null, or if it is empty, zero or contains a null or non-finite value.
    Duplicate ids resolve to the greatest row by label and embedding. Rows with a null id are dropped.
    """
    records = embeddings.select(
        col("vec_id").cast("long").alias("id"), "label", "embedding"
    ).dropna(subset="id")
    with linking.workspace(embeddings.sparkSession) as scratch:
        records = scratch.keep(
            first_row_per_key(records, ["id"], [desc("label"), desc("embedding")])
        )
        vectors = records.withColumn("dimension", size("embedding")).filter(
            "label IS NOT NULL AND dimension > 0"
        )
        edges = _find_similarity_edges(vectors, options, scratch)
        component_labels = label_connected_components(
            edges.select(col("id").alias("a"), col("root").alias("b")), scratch
        )
        edges_with_self_loops = records.selectExpr(
            "id AS vec_id", "id AS root", "0L AS n_links"
        ).union(edges)
        components = edges_with_self_loops.union(
            component_labels.selectExpr("node", "label", "0L")
        ).groupBy("vec_id")
        components = components.agg(
            F.sum("n_links").alias("n_links"), F.min("root").alias("component_id")
        )
        return materialize(
            components.withColumn("kept", col("vec_id") == col("component_id"))
        )
