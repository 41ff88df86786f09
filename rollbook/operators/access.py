"""Resolve effective read access from grants, denies and role memberships.

The operators share four table schemas:

- *entries*: ``holder``, ``scope_id``, ``is_deny``; a grant or deny for a grantee (user or role).
- *memberships*: ``principal_name``, ``holder``; the principal inherits that role's entries.
- *effective entries*: ``principal_name``, ``scope_id``, ``is_deny``; direct and inherited entries.
- *objects*: ``object_id``, ``parent_id``, ``grandparent_id``; the three scopes covering an object.

A deny on any covering scope overrides all grants.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.graphs import find_reachable_nodes
from rollbook.operators.joins import many_to_many_join, lookup, union_all
from rollbook.operators.ordered import as_of_join
from rollbook.sources.scratch import materialize

SCOPES = ("object_id", "parent_id", "grandparent_id")


def explode_scopes(objects: DataFrame, scope_cols: Sequence[str] = SCOPES) -> DataFrame:
    """Explode each row into one row per distinct, non-null ``scope_id`` that covers it."""
    scope_ids = F.array_distinct(F.array(*scope_cols))
    return objects.withColumn("scope_id", F.explode(scope_ids)).filter(
        F.isnotnull("scope_id")
    )


def apply_deny_overrides(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate entries per group, setting ``is_deny`` if any entry is a deny."""
    return entries.groupBy(*group_cols).agg(F.bool_or("is_deny").alias("is_deny"))


def assign_representatives(entries: DataFrame, memberships: DataFrame) -> DataFrame:
    """Map each ``principal_name`` to a representative (``model``) with the same set of grantees.

    A principal's grantees are its direct roles, plus itself if it has entries. The sets are
    compared by a 128-bit hash to avoid collecting each principal's roles.
    """
    self_memberships = entries.select(F.col("holder").alias("principal_name"), "holder")
    grantees = memberships.unionByName(self_memberships).distinct()
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "holder")) for seed in range(2)]
    profiles = materialize(
        grantees.groupBy("principal_name").agg(F.array(*hashes).alias("profile"))
    )
    representatives = profiles.groupBy("profile").agg(
        F.min("principal_name").alias("model")
    )
    return lookup(profiles, representatives, "profile").drop("profile")


def resolve_nested_memberships(
    memberships: DataFrame, principals: DataFrame
) -> DataFrame:
    """Return the direct and transitive role memberships of ``principals``. Cycles are allowed.

    Only roles are traversed. Users, who make up most principals, are joined in at the end.
    """
    roles = memberships.select(F.col("holder").alias("node")).distinct()
    edges = lookup(memberships.toDF("node", "neighbor"), roles, "node", "left_semi")
    ancestors = find_reachable_nodes(roles.toDF("origin"), edges).select(
        F.col("origin").alias("holder"), "node"
    )
    direct = lookup(memberships, principals, "principal_name", "left_semi")
    inherited = many_to_many_join(direct, ancestors, "holder").select(
        "principal_name", "node"
    )
    return direct.union(inherited).distinct()


def resolve_effective_entries(entries: DataFrame, memberships: DataFrame) -> DataFrame:
    """Combine direct and inherited entries into one materialized row per principal and scope."""
    inherited = many_to_many_join(memberships, entries, "holder").drop("holder")
    all_entries = inherited.unionByName(
        entries.withColumnRenamed("holder", "principal_name")
    )
    return materialize(apply_deny_overrides(all_entries, "principal_name", "scope_id"))


def resolve_object_access(
    effective_entries: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return ``principal_name``, ``object_id`` and ``is_deny`` for objects covered by an entry."""
    covered = many_to_many_join(
        effective_entries,
        explode_scopes(objects).select("scope_id", "object_id"),
        "scope_id",
    )
    return apply_deny_overrides(covered, "principal_name", "object_id")


def resolve_entries_as_of(
    requests: DataFrame,
    permission_log: DataFrame,
    membership_log: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the entries in effect for each request's principal and scopes just before the request.

    Args:
        requests: ``principal_name``, ``scope_id`` and ``order_by``, one row per covering scope.
        permission_log: ``holder``, ``scope_id``, ``order_by``, ``action`` (grant, deny or revoke).
        membership_log: ``principal_name``, ``holder``, ``order_by`` and ``is_member``.
        order_by: Columns that order rows across all three inputs and identify a request.

    Returns:
        The ``order_by`` columns, ``holder``, ``scope_id`` and ``is_deny``.
    """
    join_keys = ["principal_name", "scope_id"]
    grantees = _find_candidate_grantees(
        requests.select(*join_keys).distinct(),
        membership_log.select("principal_name", "holder").distinct(),
        permission_log.select("scope_id", "holder").distinct(),
    )
    candidates = lookup(requests, grantees, join_keys, "inner")
    with_entry = as_of_join(
        candidates, permission_log, ["holder", "scope_id"], order_by, "action"
    )
    active = with_entry.filter(F.col("action") != "revoke")
    with_membership = as_of_join(
        active, membership_log, ["principal_name", "holder"], order_by, "is_member"
    )
    effective = with_membership.filter(
        F.col("is_member") | (F.col("holder") == F.col("principal_name"))
    )
    return effective.select(
        *order_by, "holder", "scope_id", (F.col("action") == "deny").alias("is_deny")
    )


def _find_candidate_grantees(
    request_keys: DataFrame, roles: DataFrame, grantees: DataFrame
) -> DataFrame:
    """Find the grantees (the principal or its roles) that ever had an entry on a requested scope.

    A principal may have many roles and a scope many grantees. To limit join fan-out, each pair is
    expanded on the smaller side and then semi-joined against the larger one.
    """
    with_counts = request_keys
    for df, key in ((roles, "principal_name"), (grantees, "scope_id")):
        counts = df.groupBy(key).agg(F.count("*").alias(f"_per_{key}"))
        with_counts = lookup(with_counts, counts, key, "inner")
    has_fewer_roles = F.col("_per_principal_name") <= F.col("_per_scope_id")
    by_role = lookup(
        with_counts.filter(has_fewer_roles), roles, "principal_name", "inner"
    )
    by_grantee = lookup(
        with_counts.filter(~has_fewer_roles), grantees, "scope_id", "inner"
    )
    direct = request_keys.withColumn("holder", F.col("principal_name"))
    candidates = [
        lookup(union_all([by_role, direct]), grantees, grantees.columns, "left_semi"),
        lookup(by_grantee, roles, roles.columns, "left_semi"),
    ]
    return union_all(candidates).select(*direct.columns)
