"""Permission, audit and dependency tests on a synthetic catalog and log, with hand-computed results."""

from datetime import datetime, timedelta

import pytest

from rollbook.plans.governance import audit, dependencies, permissions
from rollbook.streaming.audit import stream_audit_counts
from tests.support import assert_rows, write_registry

CAMPUS = 1
SCHEMA = 2
STUDENTS = 3
ENROLLMENTS = 4
SUMMARY = 5
CATALOG = [
    (CAMPUS, None, "campus", "database"),
    (SCHEMA, CAMPUS, "Registry", "schema"),
    (STUDENTS, SCHEMA, "students", "table"),
    (ENROLLMENTS, SCHEMA, "enrollments", "table"),
    (SUMMARY, SCHEMA, "summary", "view"),
]
# (action, principal, target object or role), logged in order at one-minute intervals.
LOG_EVENTS = [
    ("read", "ana", SUMMARY),
    ("add_member", "ana", "readers"),
    ("add_member", "eva", "readers"),
    ("grant", "readers", SCHEMA),
    ("grant", "ana", STUDENTS),
    ("deny", "readers", STUDENTS),
    ("read", "ana", STUDENTS),
    ("grant", "ana", SUMMARY),
    ("read", "ana", SUMMARY),
    ("revoke", "ana", SUMMARY),
    ("grant", "luis", ENROLLMENTS),
    ("read", "luis", ENROLLMENTS),
    ("revoke", "luis", ENROLLMENTS),
    ("grant", "luis", ENROLLMENTS),
    ("grant", "readers", SCHEMA),
    ("add_member", "noa", "tutors"),
    ("add_member", "tutors", "readers"),
    ("drop_member", "eva", "readers"),
]


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2025, 9, 1) + timedelta(minutes=minute)


def make_log_record(
    log_id: int, action: str, principal: str, target: int | str | None = None
) -> dict:
    return {
        "log_id": log_id,
        "action_name": action,
        (
            "actor_name" if action in ("read", "login_failed") else "grantee_name"
        ): principal,
        "role_name" if isinstance(target, str) else "object_id": target,
        "logged_at": timestamp_at_minute(log_id),
    }


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory) -> str:
    return write_registry(
        tmp_path_factory.mktemp("story"),
        catalog_objects=CATALOG,
        object_dependencies=[(SUMMARY, STUDENTS), (SUMMARY, ENROLLMENTS)],
        security_log=[
            make_log_record(log_id, *event) for log_id, event in enumerate(LOG_EVENTS)
        ][::-1]
        * 2,
    )


def test_role_schema_grant_covers_all_objects_except_denied_table(spark, story_dir):
    readers = ("readers", "ana", "tutors")
    expected_access = {STUDENTS: False, ENROLLMENTS: True, SUMMARY: True}
    assert_rows(
        permissions.effective_permissions(spark, story_dir),
        *[(name, *access) for name in readers for access in expected_access.items()],
        ("luis", ENROLLMENTS, True),
    )
    exposed_tables = permissions.denied_tables_behind_views(spark, story_dir)
    assert_rows(exposed_tables, *[(name, STUDENTS, SUMMARY) for name in readers])
    counts = permissions.nested_role_permissions(spark, story_dir)
    assert_rows(counts, *[(name, 2, 1) for name in (*readers, "noa")], ("luis", 1, 0))


def test_revoke_does_not_remove_grant_inherited_from_role(spark, story_dir):
    assert_rows(
        permissions.ineffective_revokes(spark, story_dir),
        ("ana", SUMMARY, timestamp_at_minute(9)),
    )


def test_reads_are_checked_against_point_in_time_permissions(spark, story_dir):
    unauthorized_reads = permissions.reads_without_permission(spark, story_dir)
    assert_rows(
        unauthorized_reads,
        (0, "ana", SUMMARY, "no_grant"),
        (6, "ana", STUDENTS, "denied"),
    )


def test_grant_usage_excludes_denied_reads_and_reads_before_revoke(spark, story_dir):
    unused = permissions.unused_grants(spark, story_dir)
    assert_rows(
        unused,
        ("ana", STUDENTS, timestamp_at_minute(4)),
        ("luis", ENROLLMENTS, timestamp_at_minute(13)),
    )


def test_failed_logins_are_audited_and_burst_of_five_is_detected(spark, tmp_path):
    failures = [
        make_log_record(n, "login_failed", "Ana " if n % 2 else "ana")
        for n in (0, 5, 6, 7, 12, 18)
    ]
    log = [
        *failures,
        make_log_record(70, "deny", "ana", SCHEMA),
        make_log_record(71, "read", "ana", SCHEMA),
    ]
    data_dir = write_registry(tmp_path, security_log=log * 2)
    assert_rows(
        audit.failed_login_bursts(spark, data_dir),
        ("ana", timestamp_at_minute(0), timestamp_at_minute(12), 5, 0),
    )
    trail = (
        audit.audit_trail(spark, data_dir)
        .filter("log_id > 12")
        .select("log_id", "audit_group")
    )
    assert_rows(trail, (18, "failed_login"), (70, "permission_change"))
    assert_rows(
        stream_audit_counts(spark, data_dir),
        (timestamp_at_minute(0), "failed_login", "ana", 6),
        (timestamp_at_minute(60), "permission_change", None, 1),
    )


def test_dependency_reports_handle_chains_broken_references_and_cycles(spark, tmp_path):
    edges = [(5, 4), (5, 4), (6, 5), (6, 99), (6, None), (7, 6), (7, 8), (8, 7)]
    catalog = [*CATALOG, *[(n, SCHEMA, f"v{n}", "view") for n in (6, 7, 8)]]
    data_dir = write_registry(
        tmp_path, catalog_objects=catalog, object_dependencies=edges
    )
    inventory = dependencies.objects_per_schema(spark, data_dir)
    assert_rows(inventory, ("registry", "table", 2), ("registry", "view", 4))
    assert_rows(
        dependencies.direct_dependents(spark, data_dir),
        *[(4, "Registry", "summary")] * 2,
    )
    dependents = dependencies.transitive_dependents(spark, data_dir)
    assert_rows(dependents, (4, 5, 1), (4, 6, 2), (4, 7, 3), (4, 8, 4))
    assert_rows(
        dependencies.broken_dependencies(spark, data_dir), (6, "v6", "view", 1, True)
    )
    build_order = dependencies.object_build_order(spark, data_dir)
    assert_rows(build_order, (3, 0), (4, 0), (5, 1), (6, 2), (7, None), (8, None))


def test_synonyms_resolve_to_target_or_report_failure_reason(spark, tmp_path):
    synonym_targets = {
        10: [SUMMARY, SUMMARY, None],
        11: [CAMPUS],
        12: [3, 4],
        13: [12],
        14: [],
        15: [14],
    }
    synonym_targets |= {16: [99], 17: [17], 18: [19], 19: [20], 20: [19]}
    synonym_targets |= {n: [n - 1] for n in range(101, 140)} | {100: [10]}
    data_dir = write_registry(
        tmp_path,
        catalog_objects=[
            *CATALOG,
            *[(n, SCHEMA, f"s{n}", "synonym") for n in synonym_targets],
        ],
        object_dependencies=[
            (SUMMARY, 3),
            *[(n, t) for n, ids in synonym_targets.items() for t in ids],
        ],
    )
    unresolved = {
        "ambiguous": (12, 13),
        "dangling": (14, 15, 16),
        "cycle": (17, 18, 19, 20),
    }
    resolved_summary = ("resolved", SUMMARY, "Registry", "summary", "view")
    assert_rows(
        dependencies.resolve_synonyms(spark, data_dir).drop("synonym_name"),
        (10, *resolved_summary, 1),
        *[(n, *resolved_summary, n - 98) for n in range(100, 140)],
        (11, "other_type", CAMPUS, None, "campus", "database", 1),
        *[(n, status, *[None] * 5) for status, ids in unresolved.items() for n in ids],
    )
