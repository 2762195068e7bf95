"""Graph algorithms implemented as iterative joins and aggregations.

No step collects a node's adjacency list, so high-degree nodes cost no more than their edges. Every
iteration is checkpointed to shared storage, and only its convergence metrics reach the driver.
"""

from functools import reduce
from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from storepulse.operators.keyed import join_aggregated
from storepulse.session import ScratchStore, materialize, materialize_with_metrics

# Number of PageRank steps run as a single query between convergence checks.
RANK_STEPS = 4
# Maximum number of k-core peeling rounds before the remaining edges are checkpointed.
PEELS_PER_CHECKPOINT = 4


def label_connected_components(
    edges: DataFrame, scratch: ScratchStore | None = None
) -> DataFrame:
    """Return the connected components of the edges ``(a, b)`` as ``(node, label)``.

    The label is the component's smallest node, which itself has no row. Alternating large-star
    and small-star steps (Kiveris et al., 2014) converge in few iterations even for long chains.
    """
    pointers = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("label")
    )
    scratch = scratch or ScratchStore()
    pointers = scratch.keep(pointers.filter("node <> label").distinct())
    while True:
        previous_pointers = pointers
        pointers, metrics = scratch.keep_measured(
            _small_star(_large_star(previous_pointers)), moved=count_if("moved")
        )
        scratch.release(previous_pointers)
        if not metrics["moved"]:
            return pointers.select("node", "label")


def _large_star(pointers: DataFrame) -> DataFrame:
    """Replace each label with that label's own minimum label, if it has one."""
    next_labels = pointers.groupBy(col("node").alias("label")).agg(
        F.min("label").alias("onward")
    )
    return join_aggregated(pointers, next_labels, "label", "left").select(
        "node",
        coalesce("onward", "label").alias("label"),
        isnotnull("onward").alias("moved"),
    )


def _small_star(pointers: DataFrame) -> DataFrame:
    """Keep each node's minimum label and point its other labels to that minimum."""
    min_labels = pointers.groupBy("node").agg(F.min("label").alias("smallest"))
    is_not_min = col("label") != col("smallest")
    relabeled = join_aggregated(pointers, min_labels, "node").select(
        when(is_not_min, col("label")).otherwise(col("node")).alias("node"),
        col("smallest").alias("label"),
        (col("moved") | is_not_min).alias("moved"),
    )
    return relabeled.groupBy("node", "label").agg(bool_or("moved").alias("moved"))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``sources`` (``node``) over undirected edges ``(a, b)``.

    Returns ``(node, hops, source)`` for every reachable node; ties go to the smallest source. Traversed edges
    are pruned whenever they make up half of those remaining, so late iterations do not rescan the whole graph.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    with ScratchStore() as scratch:
        arcs, arc_metrics = scratch.keep_measured(
            edges.select(inline(both_directions).alias("node", "neighbour")),
            n=F.count("*"),
        )
        initial_frontier = sources.distinct().select(
            "node", lit(0).alias("hops"), col("node").alias("source")
        )
        levels, traversed_count, pruned_levels = [scratch.keep(initial_frontier)], 0, 0
        for hops in count(1):
            reached = arcs.join(levels[-1], "node").groupBy(
                col("neighbour").alias("node")
            )
            reached = reached.agg(
                lit(hops).alias("hops"),
                F.min("source").alias("source"),
                F.count("*").alias("n"),
            )
            # In an undirected graph, any visited neighbour of the frontier is in one of the last two levels.
            visited = reduce(DataFrame.union, levels[-2:]).select(
                "node", lit(True).alias("known")
            )
            flagged = reached.join(visited, "node", "left")
            flagged, metrics = scratch.keep_measured(
                flagged, new=count_if(isnull("known")), walked=F.sum("n")
            )
            if not metrics["new"]:
                return materialize(reduce(DataFrame.union, levels))
            traversed_count += metrics["walked"]
            if 2 * traversed_count >= arc_metrics["n"]:
                previous_arcs, expanded_nodes = arcs, reduce(
                    DataFrame.union, levels[pruned_levels:]
                )
                arcs, arc_metrics = scratch.keep_measured(
                    previous_arcs.join(expanded_nodes, "node", "left_anti"),
                    n=F.count("*"),
                )
                scratch.release(previous_arcs)
                traversed_count, pruned_levels = 0, len(levels)
            levels.append(
                flagged.filter("known IS NULL").select(initial_frontier.columns)
            )


def find_k_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the largest subset of distinct ``edges`` in which every node meets its column's minimum degree.

    Each peeling round writes only the nodes below the minimum. The remaining edges are checkpointed
    once half of the edges have been removed, or after ``PEELS_PER_CHECKPOINT`` rounds.
    """
    with ScratchStore() as scratch:
        core, core_metrics = scratch.keep_measured(edges, n=F.count("*"))
        checkpoints, removed_count, stable_columns = [core], 0, 0
        for column, min_degree in cycle(min_degrees.items()):
            low_degree = core.groupBy(column).count().filter(col("count") < min_degree)
            low_degree, metrics = scratch.keep_measured(low_degree, lost=F.sum("count"))
            if not metrics["lost"]:
                stable_columns += 1
                if stable_columns >= len(min_degrees):
                    return materialize(core.select(edges.columns))
                continue
            core, removed_count, stable_columns = (
                core.join(low_degree, column, "left_anti"),
                removed_count + metrics["lost"],
                1,
            )
            checkpoints.append(low_degree)
            if (
                2 * removed_count >= core_metrics["n"]
                or len(checkpoints) > PEELS_PER_CHECKPOINT
            ):
                core, core_metrics = scratch.keep_measured(core, n=F.count("*"))
                scratch.release(*checkpoints)
                checkpoints, removed_count = [core], 0


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links to their roots, returning ``(node, root, depth)``.

    A parent must be null or one of the nodes. Nodes in a cycle or descended from one are omitted.
    Pointer jumping doubles the distance covered in each iteration. If an iteration resolves no
    nodes, no later one can, so the loop stops.
    """
    state = nodes.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "IF(parent IS NULL, 0, 1) AS depth",
        "parent IS NULL AS done",
    )
    resolved, previous_unresolved_count = [], None
    while True:
        state, metrics = materialize_with_metrics(state, open=count_if(~col("done")))
        ancestors = reduce(DataFrame.union, resolved, state).toDF(
            "root", "next_root", "next_depth", "next_done"
        )
        resolved.append(state.filter("done"))
        if metrics["open"] in (0, previous_unresolved_count):
            return reduce(DataFrame.union, resolved).drop("done")
        previous_unresolved_count = metrics["open"]
        joined = state.filter("NOT done").join(ancestors, "root")
        state = joined.selectExpr(
            "node",
            "next_root AS root",
            "depth + next_depth AS depth",
            "next_done AS done",
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges, returning ``(node, rank)``.

    Every rank is within the relative ``tolerance`` of the exact solution. Dangling nodes (those
    without outgoing edges) distribute their rank uniformly across all nodes.

    The ranks are proportional to the solution of ``rank = base + damping * received`` for any
    constant ``base``, which is adjusted every few steps to keep the total rank stable. If no
    node's residual exceeds ``e * base``, no rank has a relative error above ``e``.
    """
    transitions, node_count = _build_transition_weights(edges, damping)
    nodes = transitions.filter("node = target")
    # A node's share of the incoming weight is a far better initial estimate than uniform ranks.
    ranks = nodes.select(
        "node", (1 - damping + damping * col("guess") * node_count).alias("rank")
    )
    base = 1 - damping
    for iteration in count():
        for _ in range(RANK_STEPS if iteration else 1):
            ranks = _propagate_ranks(ranks, transitions, base)
        delta = col("rank") - col("before")
        ranks, metrics = materialize_with_metrics(
            ranks, worst=F.max(F.abs(delta)), drift=avg(delta)
        )
        if not node_count or metrics["worst"] <= base * tolerance / (2 + tolerance):
            break
        base -= metrics["drift"]
    unnormalized = materialize(
        ranks.join(nodes, "node").selectExpr("node", "rank * stay AS rank")
    )
    return unnormalized.select(
        "node", (col("rank") / unnormalized.agg(F.sum("rank")).scalar()).alias("rank")
    )


def _build_transition_weights(
    edges: DataFrame, damping: float
) -> tuple[DataFrame, int]:
    """Return the transition weight (``share``) from each ``node`` to each ``target``, and the node count.

    Self-loops would converge slowest, so their effect is computed in closed form as the factor
    ``stay``. Every node gets a zero-weight self-loop instead, which also prevents nodes without
    incoming edges from being dropped between steps.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, received)",
        "source = target AS loop",
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("sent").alias("sent"),
        (F.sum("received") / edges.agg(F.sum("weight")).scalar()).alias("guess"),
        expr(
            f"1 / (1 - {damping}D * coalesce(try_divide(sum(IF(loop, sent, 0)), sum(sent)), 0)) AS stay"
        ),
    )
    out_edges = join_aggregated(
        edges.filter("source <> target").withColumnRenamed("source", "node"),
        nodes,
        "node",
    )
    transitions = out_edges.selectExpr(
        "node", "target", f"{damping}D * stay * weight / sent AS share"
    )
    self_loops = nodes.selectExpr(
        "node", "node AS target", "0D AS share", "stay", "guess"
    )
    transitions, metrics = materialize_with_metrics(
        transitions.unionByName(self_loops, allowMissingColumns=True),
        size=F.count("stay"),
    )
    return transitions, metrics["size"]


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, base: float
) -> DataFrame:
    """Run one power-iteration step, keeping each node's previous rank in ``before``."""
    contributions = join_aggregated(transitions, ranks, "node").groupBy("target")
    return contributions.agg(
        (base + F.sum(col("share") * col("rank"))).alias("rank"),
        F.max(when(col("node") == col("target"), col("rank"))).alias("before"),
    ).withColumnRenamed("target", "node")
