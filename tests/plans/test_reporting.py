import re
from datetime import date, datetime
from pathlib import Path

import pytest

from rollbook.plans.governance.dependencies import objects_per_schema
from rollbook.plans.governance.row_policies import (
    row_policy_load_ranking,
    row_policy_rosters,
)
from rollbook.plans.reporting import suite
from rollbook.plans.reporting.course_reports import (
    course_retakes,
    report_course_by_all_terms,
    report_course_by_term,
    top_courses,
    top_courses_per_term,
)
from rollbook.plans.reporting.stored_counts import (
    current_year_counts,
    enrollments_per_course,
    load_per_student,
    occupancy_per_term,
    refresh_stored_counts,
    repair_stored_counts,
)
from rollbook.plans.reporting.student_reports import (
    credit_load_ranking,
    report_latest_enrollment,
    report_load_ranking,
)
from rollbook.plans.reporting.suite import run_reporting_suite
from rollbook.plans.reporting.trends import cohort_retention, program_occupancy_trend
from rollbook.registry import counts
from rollbook.registry.tables import ENROLLMENT_CHANGES, ENROLLMENTS
from rollbook.sources.outputs import Outputs, Release
from tests.odd_registry import generate_edge_case_rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    final_plan,
    create_df,
    collect_rows,
    rows_read,
    settings,
    shuffled_bytes,
    stop,
    write_file,
    write_registry,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_load_ranking_returns_expected_rows(spark, school_dir):
    assert collect_rows(report_load_ranking(spark, school_dir)) == [
        ("Ana Ruiz", "13S2", 1, 1, 0),
        ("Eva Sol", "24S1", 3, 1, 0),
        ("Ana Ruiz", "24S1", 2, 2, 0),
        ("Ana Ruiz", "24S1", 2, 2, 1),
        ("Luis Peña", "24S1", 1, 3, 0),
        ("Luis Peña", "24S2", 2, 1, 1),
        ("Ana Ruiz", "25S1", 1, 1, 2),
    ]


def test_row_policy_filters_students_before_ranking(spark, school_dir):
    ranking = row_policy_load_ranking(spark, school_dir).filter("term = '24S1'")
    assert collect_rows(ranking.select("student_id", "load_rank")) == [
        (1, 1),
        (4, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("report", [report_load_ranking, credit_load_ranking])
def test_ranking_materializes_rows_and_broadcasts_ranks(spark, small_dir, report):
    with settings(spark, NO_BROADCASTS):
        ranking = report(spark, small_dir)
        assert re.findall(r"\w+Join", final_plan(ranking)) == ["BroadcastHashJoin"]
    assert not any("enrollments" in path for path in ranking.inputFiles())


def test_latest_enrollment_report_uses_single_scan(spark, small_dir):
    with settings(spark, NO_BROADCASTS):
        plan = final_plan(report_latest_enrollment(spark, small_dir))
    assert (
        sum("Scan" in line and "term:string" in line for line in plan.splitlines()) == 1
    )


def test_student_reports_return_expected_rows(spark, school_dir):
    assert_rows(
        report_latest_enrollment(spark, school_dir),
        ("Ana Ruiz", "Cálculo", "25S1"),
        *[("Luis Peña", course, "24S2") for course in ("big data", "Cálculo")],
        *[("Eva Sol", course, "24S1") for course in ("Data I", "big data", "Cálculo")],
        *[("Ana Ruiz", course, "24S1") for course in ("Data I", "big data")],
    )
    assert_rows(
        cohort_retention(spark, school_dir),
        ("13S2", "13S2", 1, 1, 0),
        ("13S2", "24S1", 1, 1, 1),
        ("24S1", "24S1", 3, 3, 1),
        ("24S1", "24S2", 3, 1, 1),
        ("24S1", "25S1", 3, 1, 1),
    )
    assert_rows(
        program_occupancy_trend(spark, school_dir).drop("program_name"),
        *[
            (1, "24S1", 3, 2, 0),
            (1, "24S2", 2, 1, 3),
            (1, "25S1", 1, 1, 2),
            (2, "24S1", 3, 1, 0),
        ],
        *[(None, "13S2", 1, 1, 0), (None, "24S1", 2, 1, 1)],
    )
    assert_rows(
        row_policy_rosters(spark, school_dir).filter("course_id = 3"),
        (3, "24S2", 2, "Cálculo", "Luis Peña"),
        (3, "25S1", 1, "Cálculo", "Ana Ruiz"),
    )


def test_counts_and_course_reports_return_expected_rows(spark, tmp_path):
    rows = [
        (1, 1, "24S1"),
        (1, 1, "24s1 "),
        (1, 1, "24S2"),
        (1, 2, "24S1"),
        (2, 2, "24S1"),
    ]
    folder = write_registry(
        tmp_path, courses=[(1, "Arte")], enrollments=[*rows, (2, 3, "85S20")]
    )
    assert_rows(enrollments_per_course(spark, folder), (1, 2), (2, 2))
    assert_rows(
        load_per_student(spark, folder), (1, "24S1", 2), (1, "24S2", 1), (2, "24S1", 1)
    )
    assert_rows(occupancy_per_term(spark, folder), ("24S1", 3), ("24S2", 1))
    assert_rows(course_retakes(spark, folder), (1, 1, 1, 2), (2, 2, 0, 1))
    assert_rows(top_courses(spark, folder), (1, 1, "Arte", 2), (2, 2, None, 2))
    top_per_term = top_courses_per_term(spark, folder, count=1)
    assert_rows(
        top_per_term, ("24S1", 1, 2, None, 2, 2 / 3), ("24S2", 1, 1, "Arte", 1, 1.0)
    )
    summary = run_reporting_suite(spark, folder).filter("row_count > 0")
    assert_rows(
        summary,
        ("per_course", 2, 4),
        ("per_student_term", 3, 4),
        ("per_term", 2, 4),
        ("course_by_term", 1, 2),
    )


def test_top_courses_reads_stored_counts_unless_stale(spark, school_dir):
    enrollments_per_course(spark, school_dir, school_dir)
    top_course = top_courses(spark, school_dir, count=1)
    assert not any("enrollments" in path for path in top_course.inputFiles())
    assert_rows(top_course, (1, 1, "Data I", 4))
    write_file(Path(school_dir) / "enrollments.parquet", ENROLLMENTS, [(1, 5, "24S1")])
    assert_rows(top_courses(spark, school_dir), (1, 5, "Arte", 1))


def test_drifted_counts_are_reported_and_repaired(spark, tmp_path):
    folder = write_registry(
        tmp_path, enrollments=[(1, course, "24S1") for course in (1, 2, 3)]
    )
    outputs = Outputs(spark, folder)
    drifted = create_df(
        spark, "course_id bigint, total bigint", [(1, 1), (2, 5), (4, 1)]
    )
    outputs.write("per_course", drifted)
    outputs.publish()
    occupancy_per_term(spark, folder, folder)
    assert_rows(
        repair_stored_counts(spark, folder, folder),
        ("per_course", None, 2, None, 5, 1, "wrong"),
        ("per_course", None, 3, None, 0, 1, "missing"),
        ("per_course", None, 4, None, 1, 0, "surplus"),
        ("per_student_term", 1, None, "24S1", 0, 3, "missing"),
    )
    assert_rows(repair_stored_counts(spark, folder, folder))


def test_repair_aggregates_term_counts_without_extra_scan(
    spark, tmp_path, full_schedules
):
    edge_cases = [
        (1, 1, "24s1 "),
        (None, 1, "24S1"),
        (1, None, "25S1"),
        (1, 1, None),
        (1, 1, ""),
    ]
    folder = write_registry(tmp_path, enrollments=full_schedules + edge_cases)
    scanned = rows_read(spark, lambda: repair_stored_counts(spark, folder, folder))
    assert round(scanned / len(full_schedules)) == len(
        ["cleaning", "per course", "per student"]
    )
    assert_rows(
        Release(spark, folder).read("per_term"), ("24S1", 40_000), ("24S2", 40_000)
    )


def test_refresh_is_incremental_and_noop_without_changes(spark, tmp_path, output_dir):
    folder, now = str(tmp_path), datetime(2025, 9, 1)
    enrollments = [(n, n % 500, f"24S{n % 2 + 1}") for n in range(20_000)]
    write_file(tmp_path / "enrollments.parquet", ENROLLMENTS, enrollments)

    def write_change_and_refresh(change_id: int, *change) -> int:
        shuffled_before = shuffled_bytes(spark)
        path = tmp_path / "enrollment_changes.parquet" / f"{change_id}.parquet"
        write_file(
            path, ENROLLMENT_CHANGES, [(change_id, change_id, *change, now, now)]
        )
        refresh_stored_counts(spark, folder, output_dir)
        return shuffled_bytes(spark) - shuffled_before

    initial_shuffle_bytes = write_change_and_refresh(1, "delete", 0, 0, "24S1")
    before = Release(spark, output_dir)
    with settings(spark, NO_BROADCASTS):
        assert (
            0
            < write_change_and_refresh(2, "insert", 1, 0, "24S2")
            < initial_shuffle_bytes / 100
        )
    after = Release(spark, output_dir)
    (reused_path,) = set(before.paths("per_student_term")) & set(
        after.paths("per_student_term")
    )
    assert reused_path.endswith("term=24S1")

    per_term = refresh_stored_counts(spark, folder, output_dir).filter(
        "count_name = 'per_term'"
    )
    assert_rows(per_term.select("term", "total"), ("24S1", 9_999), ("24S2", 10_001))
    assert Release(spark, output_dir).number == after.number
    assert not list(Path(output_dir).glob(f"write={after.number + 1}-*"))


def test_course_by_term_is_sorted_alphabetically(spark, school_dir):
    assert collect_rows(report_course_by_term(spark, school_dir)) == [
        ("big data", 3, 1, 0),
        ("Cálculo", 1, 1, 1),
        ("Data I", 4, 0, 0),
        ("Ética", 0, 0, 0),
    ]


def test_pivot_terms_are_configured_or_inferred_from_data(
    spark, school_dir, output_dir
):
    report = report_course_by_term(spark, school_dir, terms=["13s2"])
    assert report.columns == ["course_name", "term_13s2"] and collect_rows(report)[
        -1
    ] == ("Ética", 1)
    report_course_by_all_terms(spark, school_dir, output_dir)
    pivot_df = Release(spark, output_dir).read("course_by_all_terms")
    assert pivot_df.columns == [
        "course_id",
        "term_13s2",
        "term_24s1",
        "term_24s2",
        "term_25s1",
    ]
    assert (2, None, 3, 1, None) in collect_rows(pivot_df)


def test_catalog_inventory_is_sorted(spark, small_dir):
    inventory = collect_rows(objects_per_schema(spark, small_dir))
    assert inventory == sorted(inventory)


def test_current_year_counts_prunes_partitions_at_read_time(
    spark, school_dir, output_dir
):
    current_year_counts(spark, school_dir, output_dir)
    totals = current_year_counts(spark, school_dir, output_dir, today=date(2013, 1, 1))
    assert collect_rows(totals) == [(4, 1)]
    assert re.search(
        r"PartitionFilters: \[term#\d+ IN \(13S1,13S2\)", final_plan(totals)
    )
    assert Release(spark, output_dir).number == 1


def test_refresh_applies_changes_exactly_once_without_full_recompute(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_rows(2)
    output_dir = str(tmp_path / "output")
    changes = tables["enrollment_changes"]
    folder = write_registry(tmp_path, **tables | {"enrollment_changes": changes[:100]})
    refresh_stored_counts(spark, folder, output_dir)

    monkeypatch.setattr(counts, "valid_enrollments", stop)
    write_file(tmp_path / "enrollment_changes.parquet", ENROLLMENT_CHANGES, changes)
    for _ in range(2):
        refreshed = refresh_stored_counts(spark, folder, output_dir)
        assert_matches_sql(refresh_stored_counts, refreshed, folder)


def test_refresh_recomputes_overwritten_counts(spark, odd_dir, output_dir):
    refresh_stored_counts(spark, odd_dir, output_dir)
    enrollments_per_course(spark, odd_dir, output_dir)
    refreshed = refresh_stored_counts(spark, odd_dir, output_dir)
    assert_matches_sql(refresh_stored_counts, refreshed, odd_dir)


def test_suite_reuses_stored_counts_for_reports(spark, tmp_path, full_schedules):
    folder = write_registry(
        tmp_path, students=[(1,)], courses=[(1,)], enrollments=full_schedules
    )
    with settings(spark, NO_BROADCASTS):
        scanned = rows_read(spark, lambda: run_reporting_suite(spark, folder))
    expected_scans = ["cleaning", "per course", "per student", "latest"]
    assert round(scanned / len(full_schedules)) == len(expected_scans)


def test_suite_outputs_match_standalone_jobs_on_edge_cases(spark, tmp_path, output_dir):
    valid = [
        (1, 1, "24S1"),
        (1, 1, "25S1"),
        (1, 1, "25s1 "),
        (1, 2, "25S1"),
        (2, 3, "13S2"),
    ]
    unknown = [(3, 1, "24S2"), (3, 9, "26S1"), (9, 1, "24S1")]
    invalid = [
        (None, 1, "24S1"),
        (2, None, "29S2"),
        (2, 4, None),
        (2, 4, ""),
        (2, 4, "85S20"),
    ]
    folder = write_registry(
        tmp_path,
        students=[
            (1, "Ana", "Ruiz"),
            (1, "Eva", "Sol"),
            (2, None, "Gil"),
            (3, "", ""),
            (None,),
        ],
        courses=[
            (1, "Arte"),
            (1, "Arte"),
            (2, None),
            (3, ""),
            (4, "Ética"),
            (None, "Data"),
        ],
        enrollments=valid + unknown + invalid,
    )
    run_reporting_suite(spark, folder, output_dir)
    release = Release(spark, output_dir)
    jobs = {
        "per_course": enrollments_per_course,
        "course_by_term": report_course_by_term,
        "latest_enrollment": report_latest_enrollment,
    }
    for name, job in jobs.items():
        assert collect_multiset(release.read(name)) == collect_multiset(
            job(spark, folder)
        )
    expected = [("Arte", 2, 1, 1), ("Arte", 2, 1, 1), (None, 0, 0, 1), ("", 0, 0, 0)]
    assert_rows(release.read("course_by_term"), *expected)


@pytest.fixture
def stopped_suite(spark, school_dir, output_dir, monkeypatch) -> Release:
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(suite, "course_by_term", stop)
        run_reporting_suite(spark, school_dir, output_dir)
    return Release(spark, output_dir)


def test_stopped_suite_reuses_completed_outputs(
    spark, school_dir, output_dir, stopped_suite
):
    assert "load_ranking" in stopped_suite and "course_by_term" not in stopped_suite
    summary = run_reporting_suite(spark, school_dir, output_dir)
    assert_matches_sql(run_reporting_suite, summary, school_dir)
    assert Release(spark, output_dir).paths("load_ranking") == stopped_suite.paths(
        "load_ranking"
    )

    run_reporting_suite(spark, school_dir, output_dir)
    assert Release(spark, output_dir).paths("load_ranking") != stopped_suite.paths(
        "load_ranking"
    )


def test_stopped_suite_recomputes_when_input_changes(
    spark, school_dir, output_dir, stopped_suite
):
    write_file(Path(school_dir) / "enrollments.parquet", ENROLLMENTS, [(1, 1, "24S1")])
    summary = run_reporting_suite(spark, school_dir, output_dir)
    assert_matches_sql(run_reporting_suite, summary, school_dir)
