"""Test that streams match batch results regardless of micro-batch boundaries or restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.plans.events.versions import version_app_events
from rollbook.registry.tables import (
    APP_EVENT_WRITES,
    APPLICATIONS,
    ENROLLMENT_CHANGES,
    INPUT_TABLES,
    SECURITY_LOG,
)
from rollbook.registry.versions import VERSION_TABLES
from rollbook.sources.outputs import Outputs, Release
from rollbook.spec import TableSpec
from rollbook.streaming.applications import stream_application_identity
from rollbook.streaming.audit import AUDIT_TRAIL, stream_audit_counts
from rollbook.streaming.enrollments import (
    STUDENT_LOADS,
    stream_course_counts,
    stream_daily_term_changes,
    stream_enrollment_validation,
    stream_student_load,
)
from rollbook.streaming.events import stream_event_history, stream_validated_events
from rollbook.streaming.runner import Pace
from tests.odd_registry import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    collect_rows,
    stop,
    write_file,
    write_registry,
)

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)
FEED_BY_JOB = {
    stream_course_counts: ENROLLMENT_CHANGES,
    stream_student_load: ENROLLMENT_CHANGES,
    stream_daily_term_changes: ENROLLMENT_CHANGES,
    stream_enrollment_validation: ENROLLMENT_CHANGES,
    stream_validated_events: APP_EVENT_WRITES,
    stream_event_history: APP_EVENT_WRITES,
    stream_audit_counts: SECURITY_LOG,
}


class SimulatedFeed:
    """A folder of edge-case input tables; the streamed one starts empty and grows file by file."""

    def __init__(self, folder: Path, spec: TableSpec):
        tables = generate_edge_case_rows(3)
        self.folder = str(folder)
        self.spec = spec
        self.rows = tables[spec.name]
        self.files = folder / f"{spec.name}.parquet"
        self.files.mkdir()
        for other_spec in set(INPUT_TABLES) - {spec}:
            write_file(
                folder / f"{other_spec.name}.parquet",
                other_spec,
                tables[other_spec.name],
            )

    def deliver(self, rows: list[tuple]) -> None:
        write_file(
            self.files / f"{len(list(self.files.iterdir()))}.parquet", self.spec, rows
        )


def run_until_killed(
    job, spark, feed: SimulatedFeed, output_dir: str, after_publishing: bool
) -> None:
    """Run the stream and inject a failure just before or after its next batch is published."""
    original_publish = Outputs.publish

    def publish_with_failure(outputs: Outputs, **metadata) -> None:
        is_batch = any(key.endswith("_batch") for key in metadata)
        if after_publishing or not is_batch:
            original_publish(outputs, **metadata)
        if is_batch:
            stop()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Outputs, "publish", publish_with_failure)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, feed.folder, output_dir, pace=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize("job", FEED_BY_JOB)
def test_records_are_processed_exactly_once_across_restarts(
    spark, tmp_path, output_dir, job
):
    feed = SimulatedFeed(tmp_path, FEED_BY_JOB[job])
    feed.deliver(feed.rows[:100])
    run_until_killed(job, spark, feed, output_dir, after_publishing=True)
    feed.deliver(feed.rows[80:200])
    run_until_killed(job, spark, feed, output_dir, after_publishing=False)
    feed.deliver(feed.rows[200:] + feed.rows[:20])
    result = job(spark, feed.folder, output_dir, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(job, result, feed.folder)
    if job is stream_audit_counts:
        log_ids = Release(spark, output_dir).read(AUDIT_TRAIL).select("log_id")
        assert (
            log_ids.count()
            == log_ids.distinct().count()
            == sum(row[-1] for row in collect_rows(result))
        )


def test_student_ids_are_contiguous_and_stable_across_restarts(
    spark, tmp_path, output_dir
):
    feed = SimulatedFeed(tmp_path, APPLICATIONS)
    job = stream_application_identity
    assert job(spark, feed.folder, output_dir).isEmpty()
    feed.deliver(feed.rows[:20])
    run_until_killed(job, spark, feed, output_dir, after_publishing=True)
    initial_ids = dict(collect_rows(job(spark, feed.folder, output_dir)))
    feed.deliver(feed.rows)
    run_until_killed(job, spark, feed, output_dir, after_publishing=False)
    final_rows = collect_rows(job(spark, feed.folder, output_dir))

    assert sorted(initial_ids.values()) == list(range(30, 30 + len(initial_ids)))
    assert initial_ids.items() <= dict(final_rows).items()
    assert dict(final_rows).keys() == {row[0] for row in feed.rows}
    assert sorted(student_id for _, student_id in final_rows) == list(range(30, 80))
    assert Release(spark, output_dir).notes["last_student_id"] == 79
    assert not list(
        Path(output_dir).glob("_streams/*/state")
    ), "the stream keeps growing state"


def test_batch_preserves_unaffected_partitions_and_emits_zero_counts(
    spark, tmp_path, output_dir
):
    feed = SimulatedFeed(tmp_path, ENROLLMENT_CHANGES)
    times = feed.rows[0][-2:]
    feed.deliver(
        [(1, 1, "insert", 1, 1, "26S1", *times), (2, 1, "insert", 1, 1, "26S2", *times)]
    )
    stream_student_load(spark, feed.folder, output_dir)
    unchanged_path = Release(spark, output_dir).paths(STUDENT_LOADS)[0]
    feed.deliver([(3, 2, "delete", 1, 1, "26S2", *times)])
    loads = stream_student_load(spark, feed.folder, output_dir)
    assert sorted(collect_rows(loads)) == [(1, "26S1", 1), (1, "26S2", 0)]
    assert unchanged_path in Release(spark, output_dir).paths(STUDENT_LOADS)


def test_history_stream_resumes_from_batch_build(spark, tmp_path, output_dir):
    feed = SimulatedFeed(tmp_path, APP_EVENT_WRITES)
    rebuild_dir = str(tmp_path / "rebuilt")
    feed.deliver(feed.rows[:150])
    version_app_events(spark, feed.folder, output_dir)
    feed.deliver(feed.rows[150:])
    stream_event_history(spark, feed.folder, output_dir)
    version_app_events(spark, feed.folder, rebuild_dir)
    for name in VERSION_TABLES:
        streamed_df = Release(spark, output_dir).read(name).drop("bucket", "end_day")
        assert collect_multiset(streamed_df) == collect_multiset(
            Release(spark, rebuild_dir).read(name)
        )


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, odd_dir, output_dir):
    Outputs(spark, output_dir).publish(enrollment_validation_batch=4)
    with pytest.raises(StreamingQueryException, match="is at batch 0, its tables at 4"):
        stream_enrollment_validation(spark, odd_dir, output_dir)


def test_enrollment_streams_return_expected_rows(spark, tmp_path):
    day = datetime(2025, 9, 1)
    changes = [
        ("insert", 1, 2, "24s1 "),
        ("insert", 1, 2, "24S1"),
        ("delete", 1, 1, "24S1"),
    ]
    changes += [("insert", 9, 2, "24S2"), ("insert", 1, 1, "85S20")]
    folder = write_registry(
        tmp_path,
        students=[(1,)],
        courses=[(1,), (2,)],
        enrollments=[(1, 1, "24S1"), (1, 3, "24S1")],
        enrollment_changes=[
            (n, n, *change, day, day) for n, change in enumerate(changes)
        ]
        * 2,
    )
    assert_rows(stream_course_counts(spark, folder), (2, 2), (3, 1))
    daily_changes = stream_daily_term_changes(spark, folder)
    assert_rows(
        daily_changes, (day.date(), "24S1", 2, 1, 1), (day.date(), "24S2", 1, 0, 1)
    )
    statuses = stream_enrollment_validation(spark, folder)
    assert_rows(
        statuses,
        (0, "accepted"),
        (1, "accepted"),
        (3, "unknown_student"),
        (4, "bad_term"),
    )
