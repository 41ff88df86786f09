"""Merge inserts and deletes into a table that has only key columns.

A change record has the key columns, ordering columns, and ``present``: true for an insert and false
for a delete. The latest change per key determines whether the key exists, so late, duplicate and
no-op changes are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import bloom_prefilter, union_all
from rollbook.operators.ranking import get_last_per_key
from rollbook.sources.scratch import materialize


def merge_changes(
    target_df: DataFrame, changes_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each key present before or after the merge, with its ``outcome``.

    The outcome is kept, inserted or deleted. ``target_df`` may contain duplicate keys; a single
    shuffle of it both deduplicates them and applies the changes.
    """
    key_cols = target_df.columns
    latest_changes_df = get_last_per_key(changes_df, key_cols, order_by).select(
        *key_cols, "present"
    )
    states_df = (
        union_all([target_df.withColumn("existed", F.lit(True)), latest_changes_df])
        .groupBy(*key_cols)
        .agg(
            F.max("existed").isNotNull().alias("existed"),
            F.max("present").alias("present"),
        )
    )
    existed = F.col("existed")
    exists = F.coalesce("present", "existed")
    outcome = (
        F.when(existed & exists, "kept").when(exists, "inserted").otherwise("deleted")
    )
    return states_df.filter(existed | exists).select(
        *key_cols, outcome.alias("outcome")
    )


def net_changes(
    target_df: DataFrame,
    applied_df: DataFrame,
    changes_df: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest new change per key, with a row count ``delta`` of +1, -1 or 0.

    The prior state is ``target_df`` plus the changes in ``applied_df``. Changes no newer than one
    already applied to their key are skipped, so adding the result to ``applied_df`` makes retries
    idempotent. Both tables are Bloom-filtered before the shuffle, so shuffle size scales with the
    number of changes rather than table size.
    """
    key_cols = target_df.columns
    change = F.struct(*order_by, "present")
    prior_changes_df = bloom_prefilter(applied_df, changes_df.select(*key_cols))
    change_dfs = [
        prior_changes_df.select(*key_cols, change.alias("old")),
        changes_df.select(*key_cols, change.alias("new")),
    ]
    latest_changes_df = materialize(
        union_all(change_dfs)
        .groupBy(*key_cols)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(F.isnull("old") | (F.col("new") > F.col("old")))
        .select(*key_cols, "new.*", F.col("old.present").alias("was_present"))
    )
    first_change_keys_df = latest_changes_df.filter(F.isnull("was_present")).select(
        *key_cols
    )
    existing_keys_df = bloom_prefilter(target_df, first_change_keys_df).distinct()
    joined_df = latest_changes_df.join(
        existing_keys_df.withColumn("in_table", F.lit(True)), key_cols, "left"
    )
    existed = F.coalesce("was_present", "in_table", F.lit(False))
    delta = F.col("present").cast("int") - existed.cast("int")
    return materialize(
        joined_df.select(*key_cols, *order_by, "present", delta.alias("delta"))
    )
