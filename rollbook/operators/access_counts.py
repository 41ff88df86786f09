"""Count the objects each principal can read without enumerating them.

See :mod:`rollbook.operators.access` for the input schemas.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.access import SCOPES, explode_scopes
from rollbook.operators.joins import many_to_many_join, lookup, union_all
from rollbook.sources.scratch import materialize


def count_objects(
    entries: DataFrame, memberships: DataFrame, objects: DataFrame
) -> DataFrame:
    """Count ``readable_objects`` and ``denied_objects`` per principal.

    To avoid expanding a schema's objects or a large role's entries per principal, each principal
    starts from the totals of its *base*, the grantee with the most coverage rows. These totals are
    computed once for all members. Only the other grantees' coverage is then compared with the base.
    """
    coverage = materialize(_claims(entries, objects))
    grantees = materialize(_with_base_grantee(memberships, coverage))
    base_coverage = coverage.withColumnRenamed("holder", "base")
    other_grantees = grantees.filter(F.col("holder") != F.col("base"))
    other_coverage = (
        many_to_many_join(other_grantees, coverage, "holder").drop("holder").distinct()
    )
    extra_coverage = lookup(
        other_coverage,
        base_coverage,
        base_coverage.columns,
        "left_anti",
        nulls_match=True,
    )

    # Coverage of an entire parent subsumes coverage of its individual objects.
    group_cols = ["base", "measure", "parent_id"]
    parent_size = F.max("size")
    object_count = F.count("object_id")
    base_counts = base_coverage.groupBy(*group_cols).agg(
        F.greatest(parent_size, object_count).alias("base_count"),
        object_count.alias("base_singles"),
    )
    extra_counts = extra_coverage.groupBy("principal_name", *group_cols).agg(
        parent_size.alias("whole"), object_count.alias("singles")
    )
    joined = lookup(extra_counts, base_counts, group_cols, nulls_match=True).fillna(0)
    combined_count = F.greatest(
        "base_count", "whole", F.col("singles") + F.col("base_singles")
    )
    deltas = joined.withColumn("objects", combined_count - F.col("base_count"))

    base_totals = base_counts.groupBy("base", "measure").agg(
        F.sum("base_count").alias("objects")
    )
    baselines = lookup(
        grantees.filter(F.col("holder") == F.col("base")), base_totals, "base", "inner"
    )
    covered, denied = (
        F.sum(F.when(F.col("measure") == measure, F.col("objects")).otherwise(0))
        for measure in ("covered", "denied")
    )
    totals = (covered - denied).alias("readable_objects"), denied.alias(
        "denied_objects"
    )
    return union_all([baselines, deltas]).groupBy("principal_name").agg(*totals)


def _with_base_grantee(memberships: DataFrame, coverage: DataFrame) -> DataFrame:
    """List each principal's grantees with coverage, including itself; ``base`` is the largest."""
    weights = coverage.groupBy("holder").agg(F.count("*").alias("weight"))
    self_memberships = weights.withColumn("principal_name", F.col("holder"))
    roles = memberships.filter(F.col("holder") != F.col("principal_name"))
    grantees = lookup(roles, weights, "holder", "inner").unionByName(self_memberships)
    largest_grantee = F.max(F.struct("weight", "holder"))["holder"].alias("base")
    base_grantees = grantees.groupBy("principal_name").agg(largest_grantee)
    return lookup(grantees.drop("weight"), base_grantees, "principal_name")


def _claims(entries: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each grantee's object coverage, with ``measure`` set to ``covered`` or ``denied``.

    A row applies to one ``object_id`` or, if that is null, to all ``size`` objects of a parent.
    """
    parent_sizes = objects.groupBy(*SCOPES[1:]).agg(F.count("*").alias("size"))
    targets = union_all(
        [explode_scopes(parent_sizes, SCOPES[1:]), explode_scopes(objects, SCOPES[:1])]
    )
    measures = F.when(F.col("is_deny"), F.lit(["covered", "denied"])).otherwise(
        F.lit(["covered"])
    )
    return (
        many_to_many_join(entries, targets, "scope_id")
        .select(
            "holder",
            F.explode(measures).alias("measure"),
            "parent_id",
            "object_id",
            "size",
        )
        .distinct()
    )
