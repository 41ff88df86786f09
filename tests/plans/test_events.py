"""Tests for the outputs of the event jobs. The malformed payloads are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from rollbook.operators.history import OPEN_END
from rollbook.plans.events import versions
from rollbook.plans.events.activity import daily_live_events, student_event_activity
from rollbook.plans.events.ingest import ingest_json_events
from rollbook.plans.events.versions import (
    enable_event_versioning,
    events_as_of,
    merge_late_event_writes,
    restore_events,
    scan_current_events,
    version_app_events,
)
from rollbook.registry.tables import APP_EVENT_WRITES
from rollbook.registry.versions import CURRENT, HISTORY, VERSION_TABLES
from rollbook.sources.outputs import Release
from rollbook.streaming.events import stream_event_history, stream_validated_events
from tests.odd_registry import write_edge_case_registry
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    collect_rows,
    stop,
    write_file,
    write_registry,
)

MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)
WRITES = [
    (1, 7, "insert", '{"tipo":"audit","origen":"app"}', MAY, MAY),
    (2, 7, "update", "[2]", JUNE, JUNE),
    (3, 7, "update", "[3", JUNE, JUNE),
    (4, 7, "update", None, JUNE, JUNE),
    (5, 7, "touch", "[5]", JUNE, JUNE),
]


def read_version_tables(spark, data_dir: str) -> dict:
    release = Release(spark, data_dir)
    return {
        name: collect_multiset(release.read(name).select(*columns))
        for name, columns in VERSION_TABLES.items()
    }


def deliver(data_dir: Path, write_id: int, event_id: int, day: str) -> None:
    """Append a file containing one update to the event feed in `data_dir`."""
    timestamp = datetime.fromisoformat(f"2025-{day}")
    write = (write_id, event_id, "update", f"[{write_id}]", timestamp, timestamp)
    path = data_dir / "app_event_writes.parquet" / f"{write_id}.parquet"
    write_file(path, APP_EVENT_WRITES, [write])


def test_documents_are_stored_unchanged_or_quarantined(spark, tmp_path, output_dir):
    ingest_json_events(
        spark, write_registry(tmp_path, app_event_writes=WRITES * 2), output_dir
    )
    release = Release(spark, output_dir)
    documents = release.read("event_documents").select(
        "write_id", "payload", "tipo", "origen"
    )
    assert sorted(collect_rows(documents)) == [
        (1, WRITES[0][3], "audit", "app"),
        (2, "[2]", None, None),
    ]
    rejected = release.read("event_documents_quarantine").select(
        "write_id", "payload", "reason"
    )
    assert sorted(collect_rows(rejected)) == [
        (3, "[3", "malformed_json"),
        (4, None, "missing_payload"),
    ]


def test_update_moves_previous_version_to_history(spark, tmp_path, output_dir):
    version_app_events(
        spark, write_registry(tmp_path, app_event_writes=WRITES * 2), output_dir
    )
    release = Release(spark, output_dir)
    assert collect_rows(release.read(CURRENT)) == [(7, "[2]", 2, JUNE, OPEN_END)]
    assert collect_rows(release.read(HISTORY)) == [(7, WRITES[0][3], 1, MAY, JUNE)]
    rejected = (
        release.read("app_event_writes_quarantine").orderBy("write_id").select("reason")
    )
    assert collect_rows(rejected) == [
        ("malformed_json",),
        ("missing_payload",),
        ("unknown_kind",),
    ]


def test_versioning_starts_with_empty_history_and_hidden_period_columns(
    spark, tmp_path, output_dir
):
    data_dir = write_registry(tmp_path, app_event_writes=WRITES)
    enable_event_versioning(spark, data_dir, output_dir, now=JUNE)
    release = Release(spark, output_dir)
    assert collect_rows(release.read(CURRENT).select("valid_from", "valid_to")) == [
        (JUNE, OPEN_END)
    ]
    assert release.read(HISTORY).dtypes == release.read(CURRENT).dtypes
    assert release.read(HISTORY).isEmpty()
    assert collect_rows(scan_current_events(spark, output_dir)) == [(7, WRITES[0][3])]


def test_reports_from_version_tables_match_reports_from_feed(
    spark, odd_dir, output_dir
):
    version_app_events(spark, odd_dir, output_dir)
    for report in (events_as_of, daily_live_events):
        assert_matches_sql(report, report(spark, output_dir), odd_dir)


def test_merge_matches_full_rebuild_and_is_idempotent(spark, odd_dir, tmp_path):
    rebuilt_dir = str(tmp_path / "rebuilt")
    merged_dir = str(tmp_path / "merged")
    version_app_events(spark, odd_dir, rebuilt_dir)
    merge_late_event_writes(spark, odd_dir, merged_dir)
    assert read_version_tables(spark, merged_dir) == read_version_tables(
        spark, rebuilt_dir
    )

    replay_dir = write_edge_case_registry(tmp_path / "resent", seed=1)
    assert (
        merge_late_event_writes(spark, replay_dir, merged_dir)
        .filter("effect <> 'unchanged'")
        .isEmpty()
    )
    assert read_version_tables(spark, merged_dir) == read_version_tables(
        spark, rebuilt_dir
    )


def test_restore_reverts_to_target_time_and_preserves_history(
    spark, odd_dir, output_dir
):
    target_time = datetime(2025, 7, 1)
    pre_restore_time = datetime(2025, 12, 31)

    def read_snapshot(data_dir: str, at: datetime):
        return collect_multiset(events_as_of(spark, data_dir, at=at).drop("valid_from"))

    assert not restore_events(spark, odd_dir, output_dir, to=target_time).isEmpty()
    current = Release(spark, output_dir).read(CURRENT).select("event_id", "payload")
    assert collect_multiset(current) == read_snapshot(odd_dir, target_time)
    assert read_snapshot(output_dir, pre_restore_time) == read_snapshot(
        odd_dir, pre_restore_time
    )
    assert restore_events(spark, output_dir, to=target_time).isEmpty()


def test_late_write_predating_restore_preserves_all_versions(
    spark, tmp_path, output_dir
):
    deliver(tmp_path, 1, 7, "09-01")
    deliver(tmp_path, 2, 7, "10-05")
    restored = restore_events(
        spark, str(tmp_path), output_dir, now=datetime(2025, 10, 10)
    )
    assert_rows(restored, (7, "update", "[1]"))
    for write_id, day in ((3, "10-20"), (4, "10-07")):
        deliver(tmp_path, write_id, 7, day)
        result = stream_event_history(spark, str(tmp_path), output_dir)
    ids, _, starts, ends = zip(*collect_rows(result.orderBy("valid_from")))
    assert [f"{start:%m-%d}" for start in starts] == [
        "09-01",
        "10-05",
        "10-07",
        "10-10",
        "10-20",
    ]
    assert ends == (*starts[1:], None) and len(set(ids)) == 5

    streamed_tables = read_version_tables(spark, output_dir)
    version_app_events(spark, str(tmp_path), output_dir)
    assert read_version_tables(spark, output_dir) == streamed_tables


def test_merge_never_regresses_and_rewrites_only_affected_partitions(
    spark, tmp_path, output_dir
):
    for write in ((1, 7, "09-01"), (2, 7, "10-05"), (3, 8, "08-01"), (4, 8, "08-02")):
        deliver(tmp_path, *write)
    effects = collect_multiset(
        merge_late_event_writes(spark, str(tmp_path), output_dir)
    )
    first_release = Release(spark, output_dir)
    assert (
        collect_multiset(merge_late_event_writes(spark, str(tmp_path), output_dir))
        == effects
    )

    deliver(tmp_path, 5, 7, "09-20")
    deliver(tmp_path, 6, 7, "11-01")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(versions, "merge_versions", stop)
        merge_late_event_writes(spark, str(tmp_path), output_dir)
    assert Release(spark, output_dir).number == first_release.number

    merged = merge_late_event_writes(spark, str(tmp_path), output_dir).orderBy(
        "write_id"
    )
    expected = ["shortened", "closed", "unchanged", "unchanged", "new", "new"]
    assert [row.effect for row in merged.select("effect").collect()] == expected
    for name in (CURRENT, HISTORY):
        (unchanged_path,) = set(first_release.paths(name)) & set(
            Release(spark, output_dir).paths(name)
        )
        assert collect_rows(spark.read.parquet(unchanged_path).select("event_id")) == [
            (8,)
        ]


def test_version_tables_do_not_shadow_feed_in_same_directory(spark, tmp_path):
    data_dir = write_registry(tmp_path, app_event_writes=WRITES)
    enable_event_versioning(spark, data_dir, data_dir)
    assert_rows(events_as_of(spark, data_dir), (7, "[2]", JUNE))
    assert_rows(scan_current_events(spark, data_dir, data_dir), (7, "[2]"))
    assert read_version_tables(spark, data_dir)[HISTORY] == {
        (7, WRITES[0][3], 1, MAY, JUNE): 1
    }
    with pytest.raises(FileExistsError):
        enable_event_versioning(spark, data_dir, data_dir)


def test_payload_reports_match_expected_rows(spark, tmp_path):
    payload_template = '{"tipo":"pago","entidad":"estudiante","id":%d}'
    student_by_event = {10: 1, 11: 1, 12: 9}
    writes = [
        (n, n, "insert", payload_template % student, JUNE, JUNE)
        for n, student in student_by_event.items()
    ]
    students = [{"student_id": 1, "program_id": 4}]
    data_dir = write_registry(
        tmp_path, app_event_writes=WRITES + writes, students=students
    )
    assert_rows(student_event_activity(spark, data_dir), (4, "pago", 2, 1))
    first_day = date(2025, 5, 31)
    last_day = JUNE.date()
    live_counts = daily_live_events(
        spark, data_dir, first_day=first_day, last_day=last_day
    )
    assert_rows(
        live_counts, (first_day, "audit", 1), (last_day, None, 1), (last_day, "pago", 3)
    )
    assert_rows(
        stream_validated_events(spark, data_dir).filter("write_id < 10"),
        (1, True, "audit", "app"),
        *[(write_id, write_id == 2, None, None) for write_id in (2, 3, 4)],
    )
