"""Permissions, role memberships and audit records derived from the security log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ranking import get_last_per_key

LOG_ORDER = ("logged_at", "log_id")
PERMISSION_CHANGES = ("grant", "deny", "revoke")
MEMBERSHIP_CHANGES = ("add_member", "drop_member")
FAILED_LOGIN = "login_failed"


def permission_log(log: DataFrame) -> DataFrame:
    """Return the grant, deny and revoke records with a non-null grantee and object."""
    changes = log.filter(F.col("action_name").isin(*PERMISSION_CHANGES))
    return changes.select(
        F.col("grantee_name").alias("holder"),
        F.col("object_id").alias("scope_id"),
        *LOG_ORDER,
        F.col("action_name").alias("action"),
    ).filter(F.isnotnull("holder") & F.isnotnull("scope_id"))


def membership_log(log: DataFrame) -> DataFrame:
    """Return the role membership changes with a non-null principal and role."""
    changes = log.filter(F.col("action_name").isin(*MEMBERSHIP_CHANGES))
    return changes.select(
        F.col("grantee_name").alias("principal_name"),
        F.col("role_name").alias("holder"),
        *LOG_ORDER,
        (F.col("action_name") == "add_member").alias("is_member"),
    ).filter(F.isnotnull("principal_name") & F.isnotnull("holder"))


def latest_permission_changes(log: DataFrame) -> DataFrame:
    """Return the latest grant, deny or revoke for each holder and scope."""
    return get_last_per_key(permission_log(log), ["holder", "scope_id"], LOG_ORDER)


def active_permissions(log: DataFrame) -> DataFrame:
    """Return the active grants and denies. A revoke removes only the entry at its own scope."""
    active_df = latest_permission_changes(log).filter(F.col("action") != "revoke")
    return active_df.select(
        "holder", "scope_id", (F.col("action") == "deny").alias("is_deny")
    )


def active_memberships(log: DataFrame) -> DataFrame:
    """Return the active direct role memberships."""
    keys = ["principal_name", "holder"]
    return (
        get_last_per_key(membership_log(log), keys, LOG_ORDER)
        .filter("is_member")
        .select(*keys)
    )


def audited_records(log: DataFrame) -> DataFrame:
    """Return audit records for permission changes and failed logins, without deduplicating."""
    action = F.col("action_name")
    audit_group = F.when(action == FAILED_LOGIN, "failed_login").otherwise(
        "permission_change"
    )
    return log.filter(action.isin(*PERMISSION_CHANGES, FAILED_LOGIN)).select(
        "log_id",
        F.to_date("logged_at").alias("log_day"),
        "logged_at",
        audit_group.alias("audit_group"),
        "action_name",
        "actor_name",
        "grantee_name",
        "object_id",
        "client_host",
    )
