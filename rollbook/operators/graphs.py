"""Graph algorithms over edge tables with the columns ``node`` and ``neighbor``.

Every loop runs to convergence, regardless of path length. Each pass is materialized in the shared
scratch directory, which truncates the lineage and survives executor loss.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup, bloom_prefilter, union_all
from rollbook.sources.scratch import materialize

# Hops within a pass share one shuffle or broadcast of the edges, and one write.
HOPS_PER_PASS = 4


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` an ``origin`` reaches, except itself, with the shortest ``distance``."""
    edges = materialize(edges.dropna().distinct())
    keys = ["origin", "node"]
    frontier = origins.select(
        "origin", F.col("origin").alias("node"), F.lit(0).alias("distance")
    )
    pass_results = []
    for depth in count(HOPS_PER_PASS, HOPS_PER_PASS):
        frontiers = []
        for _ in range(HOPS_PER_PASS):
            neighbors = lookup(frontier, edges, "node", "inner").select(
                "origin",
                F.col("neighbor").alias("node"),
                (F.col("distance") + 1).alias("distance"),
            )
            frontier = neighbors.filter(F.col("node") != F.col("origin")).distinct()
            frontiers.append(frontier)
        reached = materialize(
            union_all(frontiers).groupBy(*keys).agg(F.min("distance").alias("distance"))
        )
        if pass_results:
            visited = bloom_prefilter(union_all(pass_results), reached.select(*keys))
            reached = materialize(reached.join(visited, keys, "left_anti"))
        pass_results.append(reached)
        frontier = reached.filter(F.col("distance") == depth)
        if frontier.isEmpty():
            return union_all(pass_results)


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return the terminal node (``end``) of each node's chain and the number of ``hops`` to it.

    Requires one ``neighbor`` per ``node``. Both results are null if the chain leads to a cycle.
    Uses pointer jumping: each pass doubles the distance covered by unresolved nodes. If a pass
    resolves none, all remaining nodes lead to cycles.
    """
    initial = edges.select("node", "neighbor", F.lit(1).cast("bigint"), F.lit(False))
    chains = materialize(initial.toDF("node", "end", "hops", "done"))
    unresolved_count = chains.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        successors = chains.select(
            F.col("node").alias("end"), F.struct("*").alias("onward")
        )
        extended = lookup(chains.filter("not done"), successors, "end").select(
            "node",
            F.coalesce("onward.end", "end"),
            F.col("hops") + F.coalesce("onward.hops", F.lit(0)),
            F.coalesce("onward.done", F.lit(True)),
        )
        chains = materialize(chains.filter("done").union(extended))
        unresolved_count, previous_count = (
            chains.filter("not done").count(),
            unresolved_count,
        )
    result_cols = [
        F.when(F.col("done"), F.col(column)).alias(column) for column in ("end", "hops")
    ]
    return chains.select("node", *result_cols)


def longest_path_lengths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``length`` of the longest path starting at each ``node``.

    The length is null for nodes that reach a cycle. Each pass raises a lower bound hop by hop, and
    nodes whose bound has converged leave the active set. Path lengths are contiguous, so once no
    node converges at a pass's last length, all remaining nodes reach a cycle.
    """
    edges = materialize(edges)
    active = edges.select("node", F.lit(1).alias("length")).distinct()
    converged = []
    for bound in count(1 + HOPS_PER_PASS, HOPS_PER_PASS):
        lengths = active
        for _ in range(HOPS_PER_PASS):
            successors = lookup(
                edges, lengths.toDF("neighbor", "length"), "neighbor", "inner"
            )
            extended = successors.select("node", F.col("length") + 1)
            lengths = (
                active.union(extended)
                .groupBy("node")
                .agg(F.max("length").alias("length"))
            )
        lengths = materialize(lengths)
        converged.append(lengths.filter(F.col("length") < bound))
        active = lengths.filter(F.col("length") == bound)
        if lengths.filter(F.col("length") == bound - 1).isEmpty():
            break
    results = union_all(
        [*converged, active.select("node", F.lit(True).alias("endless"))]
    )
    length = F.when(F.isnull("endless"), F.coalesce("length", F.lit(0)))
    return nodes.join(results, "node", "left").select("node", length.alias("length"))


def find_linked_groups(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each distinct ``key`` with ``group_id`` (the group's lowest key) and ``group_size``.

    Rows are linked if they share a non-null value in one of ``columns``. Linking each row only to
    the first row with that value gives the same components with at most one edge per occurrence.
    """
    values = df.select(key, F.posexplode(F.array(*columns))).dropna().distinct()
    key_bounds = values.groupBy("pos", "col").agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )
    edges = lookup(
        values,
        key_bounds.filter(F.col("first") < F.col("last")),
        ["pos", "col"],
        "inner",
    )
    labels = materialize(
        connected_components(edges.select(key, "first").toDF("node", "neighbor"))
    )
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = lookup(labels, groups, "component").withColumnRenamed("node", key)
    return (
        df.select(key)
        .distinct()
        .join(assignments, key, "left")
        .select(
            key,
            F.coalesce("group_id", key).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that is connected to another node.

    Each pass contracts every node into its lowest neighbor, collapsing stars and cliques at once.
    If a pass fails to halve the edge count, the next orders nodes by a hash instead. This shrinks
    any graph by a constant factor, so the number of passes is logarithmic (Bögeholz, Brand
    and Todor, "In-database connected component analysis", ICDE 2020).
    """
    labels = edges.select("node", F.col("node").alias("component")).limit(0)
    contractions = []
    edges = _to_undirected(edges)
    edge_count = edges.count()
    previous_count = math.inf
    while edge_count:
        priorities = [
            _random_priority(endpoint, len(contractions))
            for endpoint in ("node", "neighbor")
        ]
        min_by_id = F.min(F.least("node", "neighbor"))
        min_by_hash = F.min(F.least(*priorities))["node"]
        representative = min_by_id if 2 * edge_count <= previous_count else min_by_hash
        contraction = materialize(
            edges.groupBy("node").agg(representative.alias("into"))
        )
        contractions.append(contraction)
        for endpoint in ("node", "neighbor"):
            joined = lookup(
                edges, contraction.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("into", endpoint)
        edges = _to_undirected(edges)
        edge_count, previous_count = edges.count(), edge_count
    for contraction in reversed(contractions):
        labeled = lookup(contraction, labels.withColumnRenamed("node", "into"), "into")
        labels = labeled.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def _random_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("draw"), F.col(node_col).alias("node")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges in both directions, excluding self-loops."""
    reverse_edge = F.struct(
        F.col("neighbor").alias("node"), F.col("node").alias("neighbor")
    )
    non_loops = edges.filter(F.col("node") != F.col("neighbor"))
    undirected = non_loops.select(
        F.inline(F.array(F.struct("node", "neighbor"), reverse_edge))
    )
    return materialize(undirected.distinct())
