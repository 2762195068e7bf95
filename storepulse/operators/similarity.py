"""Exact set similarity join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, least, lit, xxhash64

from storepulse.operators.keyed import join_aggregated
from storepulse.operators.ordered import with_rank
from storepulse.session import materialize

# Prevents floating-point error from filtering out a pair that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_similar_sets(
    memberships: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``min_similarity``.

    ``memberships`` are distinct ``(owner, member)`` rows. Returns ``(first, second, shared,
    similarity)`` with ``first < second``.

    Identical sets are deduplicated before comparison and expanded to their owners only in the
    result, so duplicates add no cost beyond the qualifying pairs.
    """
    owners = materialize(_group_identical_sets(memberships, min_size))
    canonical_sets = owners.filter("owner = original").select("owner", "size")
    set_pairs = _similar_pairs(
        materialize(join_aggregated(memberships, canonical_sets, "owner")),
        min_similarity,
    )
    set_pairs = set_pairs.union(
        canonical_sets.select("owner", "owner", "size", lit(1.0))
    )
    owner_pairs = set_pairs.join(
        owners.selectExpr("original AS small", "owner AS one"), "small"
    ).join(owners.selectExpr("original AS large", "owner AS other"), "large")
    return owner_pairs.filter("small != large OR one < other").selectExpr(
        "least(one, other) AS first",
        "greatest(one, other) AS second",
        "shared",
        "similarity",
    )


def _group_identical_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set ``size`` and ``original``, the lowest owner ID with an identical set.

    Sets are fingerprinted by the sums of two 64-bit member hashes, which avoids collecting their members.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), "member").cast("decimal(38, 0)")) for seed in (1, 2)
    ]
    sets = memberships.groupBy("owner").agg(
        count("*").alias("size"), array(*hash_sums).alias("fingerprint")
    )
    sets = sets.filter(col("size") >= min_size)
    canonical_sets = sets.groupBy("size", "fingerprint").agg(
        F.min("owner").alias("original")
    )
    return join_aggregated(sets, canonical_sets, ["size", "fingerprint"]).select(
        "owner", "size", "original"
    )


def _similar_pairs(sized: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(small, large, shared, similarity)`` pairs from memberships that include their set's ``size``.

    Two sets with ``n`` common members still overlap after each drops its ``n - 1`` most frequent
    members (prefix filtering, Xiao et al., 2008). Candidates are therefore joined only on their
    rarest members, so a high-frequency member (e.g. one in a third of all sets) does not blow up the join.
    """
    shared_members = (
        sized.groupBy("member").agg(count("*").alias("owners")).filter("owners > 1")
    )
    ranked = with_rank(
        join_aggregated(sized, shared_members, "member"),
        ["owner"],
        [desc("owners"), "member"],
        "place",
    )

    threshold = min_similarity * _TOLERANCE_FACTOR
    min_overlap_ratio = threshold / (1 + threshold)
    small_prefixes = ranked.filter(
        col("place") >= 2 * min_overlap_ratio * col("size")
    ).selectExpr(
        "member", "owner AS small", "size AS small_size", "place AS small_place"
    )
    large_prefixes = ranked.filter(col("place") >= threshold * col("size")).selectExpr(
        "member", "owner AS large", "size AS large_size", "place AS large_place"
    )
    combined_size = col("small_size") + col("large_size")
    candidates = (
        small_prefixes.join(large_prefixes, "member")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            least("small_place", "large_place") >= min_overlap_ratio * combined_size
        )
        .select("small", "large", combined_size.alias("both_sizes"))
        .distinct()
    )

    intersections = candidates.join(
        sized.selectExpr("owner AS small", "member"), "small"
    ).join(
        sized.selectExpr("owner AS large", "member"), ["large", "member"], "left_semi"
    )
    overlaps = intersections.groupBy("small", "large", "both_sizes").agg(
        count("*").alias("shared")
    )
    scored = overlaps.selectExpr(
        "small", "large", "shared", "shared / (both_sizes - shared) AS similarity"
    )
    return scored.filter(col("similarity") >= min_similarity)
