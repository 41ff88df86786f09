"""Next-item recommendations based on members with similar baskets.

A *history* has distinct rows of ``member``, ``step`` and ``item``; a member's items at one step form
a basket. Counting item-to-item transitions would cross join every two consecutive baskets. Baskets
are instead assigned to MinHash clusters, where the collision probability equals their Jaccard
similarity (Das et al., "Google News personalization", WWW 2007). This keeps the cost linear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup
from rollbook.operators.ordered import number_rows
from rollbook.operators.ranking import top_per_group
from rollbook.sources.scratch import materialize

NUM_HASHES = 3
PRIOR_BASKETS = 3
_GLOBAL_CLUSTER = -1
_PAGE_ROWS = 8


def suggest_items(history_df: DataFrame, step: int, top_n: int) -> DataFrame:
    """Recommend ``top_n`` unseen items, ranked by ``place``, per member with a basket at ``step``.

    An item's score is its highest next-basket share across the member's clusters. A global cluster
    covers all members and items, so a member gets fewer results only when no unseen items remain.
    """
    history_df = materialize(history_df)
    clusters_df = materialize(_assign_clusters(history_df))
    order_by = ["cluster", F.desc("share"), "item"]
    ranked_df = number_rows(
        _next_item_shares(history_df, clusters_df), order_by, "position", start=0
    ).rows
    member_clusters_df = clusters_df.filter(F.col("step") == step).select(
        "member", "cluster"
    )
    members_df = member_clusters_df.filter(F.col("cluster") == _GLOBAL_CLUSTER).select(
        "member"
    )
    seen_df = (
        lookup(history_df, members_df, "member", "left_semi")
        .select("member", "item")
        .distinct()
    )
    candidates_df = _top_candidates(member_clusters_df, ranked_df, seen_df, top_n)
    scores_df = candidates_df.groupBy("member", "item").agg(
        F.max("share").alias("share")
    )
    unseen_df = scores_df.join(seen_df, ["member", "item"], "left_anti")
    return top_per_group(unseen_df, ["member"], [F.desc("share"), "item"], top_n).drop(
        "share"
    )


def _assign_clusters(history_df: DataFrame) -> DataFrame:
    """Assign baskets to MinHash clusters and the global cluster, with one row per assignment."""
    min_hashes = [F.min(F.xxhash64("item", F.lit(seed))) for seed in range(NUM_HASHES)]
    signature = F.array(*min_hashes, F.lit(_GLOBAL_CLUSTER)).alias("signature")
    baskets_df = history_df.groupBy("member", "step").agg(signature)
    return baskets_df.select("member", "step", F.explode("signature").alias("cluster"))


def _next_item_shares(history_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Compute the ``share`` of each cluster's baskets that were followed by each item.

    Shares are smoothed to down-weight small clusters.
    """
    prev_clusters_df = clusters_df.filter(
        F.col("cluster") != _GLOBAL_CLUSTER
    ).withColumn("step", F.col("step") + 1)
    next_items_df = lookup(
        history_df, prev_clusters_df, ["member", "step"], "inner"
    ).select("cluster", "item")
    occurrences_df = next_items_df.union(
        history_df.select(F.lit(_GLOBAL_CLUSTER), "item")
    )
    item_counts_df = occurrences_df.groupBy("cluster", "item").agg(
        F.count("*").alias("takes")
    )
    cluster_sizes_df = clusters_df.groupBy("cluster").agg(F.count("*").alias("baskets"))
    share = F.col("takes") / (F.col("baskets") + PRIOR_BASKETS)
    return lookup(item_counts_df, cluster_sizes_df, "cluster").select(
        "cluster", "item", share.alias("share")
    )


def _top_candidates(
    member_clusters_df: DataFrame, ranked_df: DataFrame, seen_df: DataFrame, top_n: int
) -> DataFrame:
    """Return each member's candidate items from the top of their clusters' rankings.

    For a member with ``n`` seen items, a ranking's best ``top_n`` unseen items are within its first
    ``n + top_n``, so truncating there is lossless. Rankings are joined by page to avoid scanning
    the remaining items for every member.
    """
    cluster_bounds_df = ranked_df.groupBy("cluster").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    depths_df = seen_df.groupBy("member").agg((F.count("*") + top_n).alias("depth"))
    ranges_df = lookup(
        member_clusters_df.join(depths_df, "member"),
        cluster_bounds_df,
        "cluster",
        "inner",
    ).select(
        "member",
        "first",
        F.least("last", F.col("first") + F.col("depth") - 1).alias("last"),
    )
    first_page, last_page, item_page = (
        F.floor(F.col(c) / _PAGE_ROWS) for c in ("first", "last", "position")
    )
    member_pages_df = ranges_df.withColumn(
        "page", F.explode(F.sequence(first_page, last_page))
    )
    joined_df = lookup(
        member_pages_df, ranked_df.withColumn("page", item_page), "page", "inner"
    )
    return joined_df.filter(F.col("position").between(F.col("first"), F.col("last")))
