"""Similarity join of documents on the Jaccard index of their word shingles, using Chosen Path.

This follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018):

1. Documents with identical shingle sets are merged into one node with a MinHash sketch.
2. Each run recursively splits the nodes on sampled tokens and compares the sketches within small
   buckets. Runs are repeated until the target recall is reached.
3. Candidate matches in a bucket get an edge to the first of them, and the connected components form
   groups. Each group is compared exactly, one block pair at a time, so a node pair is counted once
   however many runs found it and is never materialized. In a large group, a node is replicated only
   to the block pairs that contain its candidate matches.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.chosen_path import Similarity
from rollbook.llm.corpus import (
    document_key,
    store,
    materialize_and_clean_up,
    sanitize_text,
    exclude_documents,
)
from rollbook.llm.tasks import apply_arrow_udf
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import (
    many_to_many_join,
    lookup,
    mark_present,
    bloom_prefilter,
    union_all,
)

# Recursion depth assumed when planning runs. More runs are added if the recursion goes deeper.
_PLANNED_ROUNDS = 2
# Number of members sampled to represent an oversized bucket or a large group.
_SAMPLED_MEMBERS = 9
# Exact comparison blocks hold fewer nodes when the average shingle count exceeds this value.
_TYPICAL_SHINGLE_COUNT = 1024
# Up to this many blocks, comparing all block pairs is cheaper than pruning them.
_SMALL_GROUP_BLOCKS = 8


def cluster_similar_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = 0.99,
    bucket_nodes: int = 2048,
    block_nodes: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``document``, ``first``, ``class_size`` and ``n_links``.

    Similar documents are linked, and a cluster is a connected component of those links. ``first``
    is the cluster's lowest document key. ``n_links`` counts the other documents linked to this one,
    including exact duplicates. Every link is verified on the full shingle sets. A link at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.

    Words are split on whitespace and lowercased. A text shorter than a shingle counts as one
    shingle. Null and empty texts have no links. Duplicate rows are reported as a single document.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    key = document_key(id_column, text_column).alias("document")
    texts = docs.select(key, sanitize_text(text_column).alias("text"))
    sketch_type = "struct<fingerprint: binary, shingles: bigint, tokens: binary>"
    sketch = apply_arrow_udf(similarity.sketch, sketch_type, "text").alias("sketch")
    sketches = store(
        texts.select("document", sketch).select("document", "sketch.*").distinct()
    )
    by_shingle_set = sketches.dropna().groupBy("fingerprint", "shingles", "tokens")
    deduplicated = by_shingle_set.agg(
        F.min("document").alias("document"), F.count("*").alias("copies")
    )
    nodes = store(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    def build_candidate_edges() -> DataFrame:
        return _find_candidate_edges(
            nodes.select("node", "tokens"), similarity, recall, bucket_nodes
        )

    def build_candidate_groups(ties: DataFrame) -> DataFrame:
        return (
            connected_components(ties)
            .toDF("node", "group")
            .join(nodes.drop("tokens"), "node")
        )

    def find_linked_nodes() -> DataFrame:
        edges = materialize_and_clean_up(build_candidate_edges)
        grouped = materialize_and_clean_up(partial(build_candidate_groups, edges))
        candidate_texts = bloom_prefilter(
            texts, grouped.select("document")
        ).dropDuplicates(["document"])
        links = _compute_exact_links(
            store(grouped.join(candidate_texts, "document")),
            edges,
            similarity,
            block_nodes,
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        cluster_id = F.coalesce("class", "node").alias("class")
        joined = nodes.join(links, "node", "left").filter("links > 0 or copies > 1")
        return joined.select("fingerprint", "document", "copies", n_links, cluster_id)

    linked_nodes = materialize_and_clean_up(find_linked_nodes)
    clusters = linked_nodes.groupBy("class").agg(
        F.min("document").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters_by_fingerprint = lookup(
        linked_nodes.select("fingerprint", "class", "n_links"), clusters, "class"
    )
    return lookup(sketches, clusters_by_fingerprint, "fingerprint").select(
        "document",
        F.coalesce("first", "document").alias("first"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_per_cluster(
    docs: DataFrame,
    clusters: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of the document with the lowest id in each cluster, with columns unchanged."""
    duplicates = clusters.filter(F.col("document") != F.col("first"))
    return exclude_documents(docs, document_key(id_column, text_column), duplicates)


def _find_candidate_edges(
    nodes: DataFrame, similarity: Similarity, recall: float, bucket_nodes: int
) -> DataFrame:
    """Return edges connecting candidate pairs, adding runs to meet recall at the depth reached."""
    edges, runs, rounds, miss_probability = [], range(0), _PLANNED_ROUNDS, 1.0
    while miss_probability > 1 - recall:
        run_miss_probability = 1 - similarity.survival(rounds)
        required_runs = next(
            n
            for n in count(1)
            if miss_probability * run_miss_probability**n <= 1 - recall
        )
        runs = range(runs.stop, runs.stop + required_runs)
        edges_by_round = _split_buckets(nodes, runs, similarity, bucket_nodes)
        edges = edges + edges_by_round
        rounds = len(edges_by_round)
        miss_probability *= (1 - similarity.survival(rounds)) ** required_runs
    return union_all(edges)


def _split_buckets(
    nodes: DataFrame, runs: range, similarity: Similarity, bucket_nodes: int
) -> list[DataFrame]:
    """Split buckets for all runs at once until each is small or dense. Return edges per round."""
    frontier = nodes.withColumn("paths", F.lit(list(runs)).cast("array<bigint>"))
    edge_type = "array<struct<node: bigint, neighbor: bigint>>"
    candidate_edges = apply_arrow_udf(similarity.likely_ties, edge_type, "members")
    is_dense = apply_arrow_udf(similarity.are_dense, "boolean", "sample")
    edges_by_round = []
    while True:
        members = materialize_and_clean_up(
            partial(_find_shared_paths, frontier, similarity)
        )
        is_small = F.col("count") <= bucket_nodes
        small_buckets = (
            members.filter(is_small)
            .groupBy("path")
            .agg(_collect_members("node", "tokens"))
        )
        edges = small_buckets.select(F.inline(candidate_edges))
        oversized = members.filter(~is_small)
        if oversized.isEmpty():
            return [*edges_by_round, edges]

        samples = oversized.groupBy("path").agg(
            F.min("node").alias("neighbor"), _sample_members("tokens", "tokens", "path")
        )
        density_flags = store(
            samples.select("path", "neighbor", is_dense.alias("dense"))
        )
        flagged = lookup(oversized, density_flags, "path")
        # Send dense buckets to the exact comparison without splitting them further.
        edges_by_round.append(
            edges.union(flagged.filter("dense").select("node", "neighbor"))
        )
        if density_flags.filter("not dense").isEmpty():
            return edges_by_round
        sparse = flagged.filter("not dense").groupBy("node", "tokens")
        frontier = sparse.agg(F.collect_list("path").alias("paths"))


def _find_shared_paths(frontier: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the nodes on each next-round ``path`` shared by multiple nodes, with their ``count``.

    Most paths have only one node, so sketches are joined after those paths are filtered out.
    """
    next_paths = apply_arrow_udf(
        similarity.extend_paths, "array<bigint>", "tokens", "paths"
    )
    node_paths = store(frontier.select("node", F.explode(next_paths).alias("path")))
    buckets = node_paths.groupBy("path").count().filter(F.col("count") > 1)
    return lookup(node_paths, buckets, "path", "inner").join(
        frontier.drop("paths"), "node"
    )


def _compute_exact_links(
    members: DataFrame, ties: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Return each linked ``node``, its ``class`` and its ``links`` to other nodes' documents.

    The core of a large group is known to be a clique, so its links are counted without pairwise
    comparison. This avoids quadratic cost on large sets of near duplicates.
    """
    block_counts = store(_count_blocks(members, F.lit(False), block_nodes))
    large_groups = block_counts.filter(F.col("rim_blocks") > _SMALL_GROUP_BLOCKS)
    flagged = members.withColumn("core", F.lit(False))
    core_links = []
    if not large_groups.isEmpty():
        core_nodes = store(
            _find_core_nodes(
                lookup(members, large_groups, "group", "inner"), similarity
            )
        )
        flagged = mark_present(members, core_nodes, "core")
        block_counts = store(_count_blocks(flagged, F.col("core"), block_nodes))
        core_links = [_count_core_links(flagged.filter("core"))]
    link_type = "array<struct<node: bigint, neighbor: bigint, links: bigint>>"
    verified_links = F.inline(
        apply_arrow_udf(similarity.exact_links, link_type, "members")
    )
    links = store(
        union_all(
            [
                _build_block_pairs(flagged, block_counts, ties).select(
                    verified_links, "whole"
                ),
                *core_links,
            ]
        )
    )

    cross_block_components = connected_components(
        links.filter("not whole").select("node", "neighbor")
    )
    return (
        union_all([links, cross_block_components])
        .groupBy("node")
        .agg(
            F.sum("links").alias("links"),
            F.coalesce(F.min("component"), F.min("neighbor")).alias("class"),
        )
    )


def _find_core_nodes(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``node`` id of each member that is close to the center of its group."""
    samples = members.groupBy("group").agg(_sample_members("text", "fingerprint"))
    block_id = F.pmod(F.xxhash64("fingerprint"), "rim_blocks")
    blocks = members.groupBy("group", block_id).agg(_collect_members("node", "text"))
    core_nodes = apply_arrow_udf(
        similarity.core_nodes, "array<bigint>", "members", "sample"
    )
    return lookup(blocks, samples, "group", "inner").select(
        F.explode(core_nodes).alias("node")
    )


def _count_core_links(core_members: DataFrame) -> DataFrame:
    aggregations = F.min("node").alias("neighbor"), F.sum("copies").alias("in_core")
    links = (F.col("in_core") - F.col("copies")).alias("links")
    with_totals = lookup(
        core_members, core_members.groupBy("group").agg(*aggregations), "group"
    )
    return with_totals.select("node", "neighbor", links, F.lit(False).alias("whole"))


def _build_block_pairs(
    members: DataFrame, block_counts: DataFrame, ties: DataFrame
) -> DataFrame:
    """Return the ``members`` to compare for each block pair in a group, skipping core-core pairs.

    Rim (non-core) blocks are numbered before core blocks. ``whole`` is true when a block pair is
    the only one in its group.
    """
    is_core = F.col("core")
    rim_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")
    node_hash = F.xxhash64("fingerprint")
    block_id = F.when(is_core, rim_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, rim_blocks)
    )
    n_partner_blocks = F.when(is_core, rim_blocks).otherwise(rim_blocks + core_blocks)
    is_single_block = (rim_blocks + core_blocks == 1).alias("whole")

    def assign_blocks(groups: DataFrame) -> DataFrame:
        return lookup(members, groups, "group", "inner").withColumn("block", block_id)

    small_group_members = assign_blocks(
        block_counts.filter(rim_blocks.between(1, _SMALL_GROUP_BLOCKS))
    )
    replicated = small_group_members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1))
    )
    if not (
        large_groups := block_counts.filter(rim_blocks > _SMALL_GROUP_BLOCKS)
    ).isEmpty():
        candidate_blocks = store(
            _partner_blocks(
                assign_blocks(large_groups).select("node", "block", "core"), ties
            )
        )
        replicated = replicated.unionByName(
            assign_blocks(large_groups).join(candidate_blocks, "node")
        )
    return (
        replicated.withColumn(
            "side", F.signum(F.col("block") - F.col("other")).cast("int")
        )
        .groupBy(
            "group",
            is_single_block,
            F.least("block", "other"),
            F.greatest("block", "other"),
        )
        .agg(_collect_members("node", "side", "copies", "text"))
    )


def _partner_blocks(placed: DataFrame, ties: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ``other`` block containing a node it shares a neighbor with.

    In a chain of revisions, each node has few such blocks regardless of the chain's length. Core
    nodes are paired only with rim (non-core) blocks.
    """
    endpoints = ties.select(
        F.explode(F.array("node", "neighbor")).alias("node"), "neighbor"
    )
    endpoint_blocks = store(endpoints.distinct().join(placed, "node"))

    def join_on_neighbor(sources: DataFrame, targets: DataFrame) -> DataFrame:
        blocks = targets.select("neighbor", F.col("block").alias("other")).distinct()
        return many_to_many_join(
            sources.select("neighbor", "node"), blocks, "neighbor"
        ).drop("neighbor")

    non_core = endpoint_blocks.filter("not core")
    return (
        join_on_neighbor(non_core, endpoint_blocks)
        .union(join_on_neighbor(endpoint_blocks.filter("core"), non_core))
        .distinct()
    )


def _count_blocks(members: DataFrame, is_core: Column, block_nodes: int) -> DataFrame:
    """Return the number of ``rim_blocks`` and ``core_blocks`` each group needs."""
    weight = F.greatest(F.col("shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1))
    rim_weight, core_weight = (
        F.sum(F.when(condition, weight).otherwise(0))
        for condition in (~is_core, is_core)
    )
    return members.groupBy("group").agg(
        F.ceil(rim_weight / block_nodes).alias("rim_blocks"),
        F.ceil(core_weight / block_nodes).alias("core_blocks"),
    )


def _collect_members(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns))).alias("members")


def _sample_members(column: str, *hash_columns: str) -> Column:
    hashes = (
        F.xxhash64(F.lit(seed), *hash_columns) for seed in range(_SAMPLED_MEMBERS)
    )
    return F.array(*[F.min_by(column, row_hash) for row_hash in hashes]).alias("sample")
