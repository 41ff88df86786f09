"""Skew-resistant join operators.

Tables that grow with the data never get a broadcast hint. Spark automatically broadcasts a side
under its size threshold; these functions handle the case where both sides exceed it.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sketches import frequent_values
from rollbook.sources.scratch import materialize

_FILTERING_JOINS = ("left_semi", "left_anti")

# Approximate minimum share of rows for a key to be salted. This bounds the number of salted keys.
_MIN_SALTED_SHARE = 0.0001

# Bloom filter size in 64-bit words. The false positive rate is about 2% at one million keys.
_BLOOM_FILTER_WORDS = 1 << 18

_BROADCAST_ROWS = 500_000

# Takes a minimum share and returns the keys with roughly that share of a table's rows or more.
FrequentKeys = Callable[[float], DataFrame]


class BloomSplit(NamedTuple):
    """Rows split by a Bloom filter into possible matches and definite non-matches."""

    likely: DataFrame
    others: DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition of a shuffle join, but only if both
    sides come directly from a shuffle and no downstream operator relies on the join's partitioning.
    It silently skips the optimization when an aggregation on the join key produces ``lookup_df``
    or follows the join, which is the usual case here. Also joining on a hash of the key forces
    dedicated shuffles for this join, so its skewed partitions can always be split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _require_same_types(rows, lookup_df, keys)
    right_keys = [f"_matched_{key}" for key in keys]
    equals_op = "<=>" if nulls_match else "="
    conditions = [
        f"`{key}` {equals_op} `{right_key}`" for key, right_key in zip(keys, right_keys)
    ]
    # The seed prevents consecutive lookups on the same key from sharing a partitioning.
    seed = len(rows.columns)
    conditions.append(f"hash(`{keys[0]}`, {seed}) = hash(`{right_keys[0]}`, {seed})")
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    joined_df = rows.join(renamed_df, F.expr(" AND ".join(conditions)), how)
    return joined_df if how in _FILTERING_JOINS else joined_df.drop(*right_keys)


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    frequent_keys: FrequentKeys | None = None,
) -> DataFrame:
    """Run a salted :func:`lookup` for raw ``rows`` that cannot be deduplicated first.

    Exact duplicates compress so well that AQE, which measures bytes, misses the skew. One scan
    with a sketch finds the hot keys that would fill two partitions. Their rows are salted by input
    partition ID, and the matching ``lookup_df`` row is replicated for every salt. Callers that
    already have row counts can pass ``frequent_keys`` to skip the scan.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    min_share = max(2 / num_partitions, _MIN_SALTED_SHARE)
    if frequent_keys:
        hot_keys = frequent_keys(min_share).select(key_hash.alias("key_hash")).collect()
    else:
        hot_keys = frequent_values(
            rows.select(key_hash.alias("key_hash")), "key_hash", min_share
        ).collect()
    if not hot_keys:
        return lookup(rows, lookup_df, keys, how)
    num_salts = F.when(
        key_hash.isin([row.key_hash for row in hot_keys]), num_partitions
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def bounded_lookup(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a bounded number of ``rows``, such as a top ten, to a large ``lookup_df``.

    An outer join cannot broadcast its preserved side and would shuffle all of ``lookup_df``, so
    the table is first filtered with a broadcast semi-join on the keys.
    """
    filtered_df = lookup_df.join(F.broadcast(rows.select(key)), key, "left_semi")
    return rows.join(filtered_df, key, "left")


def materialized_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Run :func:`lookup` against a narrow, usually small table, avoiding a shuffle of ``rows``.

    The table is materialized and counted first, and broadcast only if within a fixed row limit.
    """
    materialized_df = materialize(lookup_df)
    right_df = (
        F.broadcast(materialized_df)
        if materialized_df.count() <= _BROADCAST_ROWS
        else materialized_df
    )
    return lookup(rows, right_df, on, nulls_match=nulls_match)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows whose key is not in ``keys``, with no false negatives or shuffle of ``rows``."""
    return rows.join(*_build_bloom_filter(rows, keys, _BLOOM_FILTER_WORDS), "left_semi")


def exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against a small set of ``keys``. Most rows are never shuffled."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys)
    return unmatched_df.unionByName(
        lookup(candidates_df, keys, keys.columns, "left_anti")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, filter_words: int = _BLOOM_FILTER_WORDS
) -> BloomSplit:
    """Split out the rows whose key may be in ``keys``, so that only those need an exact join.

    The keys are aggregated into a Bloom filter of at most ``filter_words`` rows, so the broadcast
    size is bounded regardless of the number of keys.
    """
    bloom_filter = _build_bloom_filter(rows, keys, filter_words)
    return BloomSplit(*[rows.join(*bloom_filter, how) for how in _FILTERING_JOINS])


def mark_present(
    rows: DataFrame, keys: DataFrame, flag: str, nulls_match: bool = False
) -> DataFrame:
    """Add a boolean ``flag`` for whether the row's key is in ``keys``, which must be distinct."""
    flagged_keys_df = keys.withColumn(flag, F.lit(True))
    joined_df = lookup(rows, flagged_keys_df, keys.columns, nulls_match=nulls_match)
    return joined_df.withColumn(flag, F.col(flag).isNotNull())


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, key: str, tile_rows: int = 1024
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    AQE detects skew by input size, so it misses keys with modest input but huge output. Each side
    of a hot key is therefore split into hash buckets (bands) of about ``tile_rows`` rows, and every
    pair of bands (a tile) is joined under its own shuffle key.
    """
    tagged_keys_df = left_df.select(key, F.lit(True).alias("is_left")).union(
        right_df.select(key, F.lit(False))
    )
    hot_keys_df = (
        tagged_keys_df.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("_left_bands"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_right_bands"),
        )
        .filter(F.greatest("_left_bands", "_right_bands") > 1)
    )

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        sized_df = lookup(rows, hot_keys_df, key).fillna(
            1, ["_left_bands", "_right_bands"]
        )
        return sized_df.filter(F.col(f"_{other_side}_bands") > 0).select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), F.col(f"_{side}_bands")).alias(
                f"_{side}_band"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_bands") - 1)).alias(
                f"_{other_side}_band"
            ),
        )

    tile_cols = ["_left_band", "_right_band"]
    joined_df = assign_tiles(left_df, "left", "right").join(
        assign_tiles(right_df, "right", "left"), [key, *tile_cols]
    )
    return joined_df.drop(*tile_cols)


def _build_bloom_filter(
    rows: DataFrame, keys: DataFrame, words: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter table and its join condition. Each key sets two bits of one word."""
    _require_same_types(rows, keys, keys.columns)
    key_hash = f"xxhash64(`{'`, `'.join(keys.columns)}`)"
    word_index = f"pmod({key_hash}, {words})"
    bitmask = f"(1L << int({key_hash} >>> 58) | 1L << int({key_hash} >>> 52 & 63))"
    filter_df = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return F.broadcast(filter_df), F.expr(
        f"{word_index} = _word AND (_bits & {bitmask}) = {bitmask}"
    )


def _require_same_types(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> None:
    if any(
        rows.schema[k].simpleString() != lookup_df.schema[k].simpleString()
        for k in keys
    ):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides to hash alike"
        )
