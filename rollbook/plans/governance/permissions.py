"""Read permission reports derived from the security log.

A permission on a database or schema is inherited by all objects in it. A deny overrides any grant.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.access import (
    SCOPES,
    apply_deny_overrides,
    resolve_entries_as_of,
    resolve_effective_entries,
    assign_representatives,
    resolve_nested_memberships,
    resolve_object_access,
    explode_scopes,
)
from rollbook.operators.access_counts import count_objects
from rollbook.operators.joins import many_to_many_join, lookup
from rollbook.registry.catalog import READABLE_TYPES, objects_of_type, with_parents
from rollbook.registry.security import (
    LOG_ORDER,
    permission_log,
    latest_permission_changes,
    membership_log,
    active_permissions,
    active_memberships,
)
from rollbook.registry.tables import CATALOG_OBJECTS, OBJECT_DEPENDENCIES, SECURITY_LOG
from rollbook.sources.inputs import Inputs
from rollbook.sources.scratch import materialize


def effective_permissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each principal's read access to tables and views from direct and role permissions."""
    inputs = Inputs(spark, input_dir)
    objects = objects_of_type(inputs.read(CATALOG_OBJECTS), *READABLE_TYPES)
    decisions = resolve_object_access(_read_direct_permissions(inputs), objects)
    return decisions.select(
        "principal_name", "object_id", (~F.col("is_deny")).alias("can_read")
    )


def nested_role_permissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each principal's allowed and denied tables and views, resolving nested roles.

    Principals with the same roles and no direct permissions are evaluated once as a group.
    """
    inputs = Inputs(spark, input_dir)
    log = inputs.read(SECURITY_LOG)
    permissions = materialize(active_permissions(log))
    memberships = materialize(active_memberships(log))
    representatives = materialize(assign_representatives(permissions, memberships))
    nested_memberships = resolve_nested_memberships(
        memberships, representatives.filter("principal_name = model").drop("model")
    )
    objects = objects_of_type(inputs.read(CATALOG_OBJECTS), *READABLE_TYPES)
    counts = count_objects(permissions, nested_memberships, objects).withColumnRenamed(
        "principal_name", "model"
    )
    return lookup(representatives, counts, "model", "inner").drop("model")


def denied_tables_behind_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find principals who are denied a table but can read a view that directly depends on it.

    The join starts from the readable views, each of which depends on a few tables. Starting from
    the denied tables would fan out each principal denied a widely used table to every view on it.
    """
    inputs = Inputs(spark, input_dir)
    catalog = inputs.read(CATALOG_OBJECTS)
    permissions = _read_direct_permissions(inputs)
    denies = permissions.filter("is_deny").drop("is_deny")

    def semi_join_denies(df: DataFrame, join_key: str) -> DataFrame:
        return lookup(df, denies.select(join_key).distinct(), join_key, "left_semi")

    dependencies = (
        inputs.read(OBJECT_DEPENDENCIES).toDF("view_id", "table_id").distinct()
    )
    denied_tables = semi_join_denies(
        explode_scopes(objects_of_type(catalog, "table")), "scope_id"
    )
    table_scopes = denied_tables.select(
        F.col("object_id").alias("table_id"), "scope_id"
    )
    denied_dependencies = materialize(
        lookup(dependencies, table_scopes, "table_id", "inner")
    )

    candidate_ids = denied_dependencies.select(
        F.col("view_id").alias("object_id")
    ).distinct()
    candidate_views = objects_of_type(catalog, "view").join(candidate_ids, "object_id")
    candidate_permissions = semi_join_denies(permissions, "principal_name")
    view_grants = resolve_object_access(candidate_permissions, candidate_views).filter(
        ~F.col("is_deny")
    )
    readable_views = materialize(
        view_grants.select("principal_name", F.col("object_id").alias("view_id"))
    )
    exposures = lookup(
        many_to_many_join(readable_views, denied_dependencies, "view_id"),
        denies,
        denies.columns,
        "left_semi",
    )
    return exposures.select("principal_name", "table_id", "view_id").distinct()


def ineffective_revokes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List revokes on a table or view that the grantee can still read.

    A revoke removes a single permission entry. Grants inherited from the schema, the database or
    one of the grantee's roles still apply; only a deny would block access.
    """
    inputs = Inputs(spark, input_dir)
    log = inputs.read(SECURITY_LOG)
    latest_changes = latest_permission_changes(log)
    revokes = latest_changes.filter(F.col("action") == "revoke").select(
        F.col("holder").alias("principal_name"),
        F.col("scope_id").alias("object_id"),
        F.col("logged_at").alias("revoked_at"),
    )
    objects = objects_of_type(inputs.read(CATALOG_OBJECTS), *READABLE_TYPES)
    revoke_scopes = materialize(
        explode_scopes(lookup(revokes, objects, "object_id", "inner"))
    )

    def semi_join_revokes(df: DataFrame, join_key: str) -> DataFrame:
        return lookup(
            df, revoke_scopes.select(join_key).distinct(), join_key, "left_semi"
        )

    memberships = semi_join_revokes(active_memberships(log), "principal_name")
    permissions = resolve_effective_entries(
        semi_join_revokes(active_permissions(log), "scope_id"), memberships
    )
    matched_permissions = lookup(
        revoke_scopes, permissions, ["principal_name", "scope_id"], "inner"
    )
    return (
        apply_deny_overrides(matched_permissions, *revokes.columns)
        .filter(~F.col("is_deny"))
        .drop("is_deny")
    )


def reads_without_permission(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the logged reads that were denied or had no grant at read time."""
    inputs = Inputs(spark, input_dir)
    reads = _load_read_events(inputs)
    decisions = apply_deny_overrides(_entries_at_read_time(reads, inputs), *LOG_ORDER)
    reason = F.when(F.col("is_deny"), "denied").when(F.isnull("is_deny"), "no_grant")
    audited_reads = reads.join(decisions, list(LOG_ORDER), "left").withColumn(
        "reason", reason
    )
    return audited_reads.filter(F.isnotnull("reason")).select(
        "log_id", "actor_name", "object_id", "reason"
    )


def unused_grants(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the active grants that no logged read has used, as candidates for revocation.

    A read uses a grant if it was allowed and, at read time, the grant was active, covered the
    object, and belonged to the reader or one of their roles. Reads before a revoke or deny
    don't count as usage of a grant that was reissued afterwards.
    """
    inputs = Inputs(spark, input_dir)
    grant_keys = ["holder", "scope_id"]
    log_position = F.struct(*LOG_ORDER)
    is_grant = F.col("action") == "grant"
    matched_permissions = materialize(
        _entries_at_read_time(_load_read_events(inputs), inputs)
    )
    allowed_reads = matched_permissions.join(
        matched_permissions.filter("is_deny").select("log_id"), "log_id", "left_anti"
    )
    latest_usage = allowed_reads.groupBy(*grant_keys).agg(
        F.max(log_position).alias("used")
    )
    grouped_changes = permission_log(inputs.read(SECURITY_LOG)).groupBy(*grant_keys)
    grants = grouped_changes.agg(
        F.max(F.when(is_grant, log_position)).alias("granted"),
        F.max(F.when(~is_grant, log_position)).alias("ended"),
    )

    def is_after_last_revoke_or_deny(event_col: str) -> Column:
        return F.isnotnull(event_col) & (
            F.isnull("ended") | (F.col(event_col) > F.col("ended"))
        )

    grant_usage = grants.join(latest_usage, grant_keys, "left")
    return grant_usage.filter(
        is_after_last_revoke_or_deny("granted") & ~is_after_last_revoke_or_deny("used")
    ).select(
        F.col("holder").alias("grantee_name"),
        F.col("scope_id").alias("object_id"),
        F.col("granted.logged_at").alias("granted_at"),
    )


def _read_direct_permissions(inputs: Inputs) -> DataFrame:
    log = inputs.read(SECURITY_LOG)
    return resolve_effective_entries(active_permissions(log), active_memberships(log))


def _load_read_events(inputs: Inputs) -> DataFrame:
    """Return distinct read events with a non-null actor and object, plus the object's scopes."""
    catalog = inputs.read(CATALOG_OBJECTS)
    reads = inputs.read(SECURITY_LOG).filter(F.col("action_name") == "read")
    distinct_reads = (
        reads.select(*LOG_ORDER, "actor_name", "object_id").dropna().distinct()
    )
    return materialize(
        lookup(
            distinct_reads, with_parents(catalog, catalog).select(*SCOPES), "object_id"
        )
    )


def _entries_at_read_time(reads: DataFrame, inputs: Inputs) -> DataFrame:
    log = inputs.read(SECURITY_LOG)
    principal = F.col("actor_name").alias("principal_name")
    requests = explode_scopes(reads).select(principal, "scope_id", *LOG_ORDER)
    return resolve_entries_as_of(
        requests, permission_log(log), membership_log(log), LOG_ORDER
    )
