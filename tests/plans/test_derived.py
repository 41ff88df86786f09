"""Counts, sorted copies and the side table follow every job that changes a registry in place."""

from pathlib import Path

import pytest

from rollbook.functions.terms import TERMS
from rollbook.operators import joins
from rollbook.plans.changes import maintenance
from rollbook.plans.changes.deletes import (
    delete_courses_cascade,
    delete_enrollments_by_key,
    delete_programs_set_null,
    delete_students_cascade,
)
from rollbook.plans.changes.duplicates import merge_duplicate_parents
from rollbook.plans.changes.maintenance import maintain_registry
from rollbook.plans.changes.merges import merge_enrollment_changes
from rollbook.plans.changes.students import (
    atomic_age_increment,
    deactivate_lapsed_students,
    swap_misfiled_names,
)
from rollbook.plans.loading.enrollments import (
    insert_enrollment_batches,
    load_enrollments,
)
from rollbook.plans.loading.rebuild import rebuild_registry
from rollbook.plans.loading.students import admit_applications, quarantine_students
from rollbook.plans.reporting.suite import run_reporting_suite
from rollbook.registry import cascades, counts, derived
from rollbook.registry.counts import (
    ALL_COUNTS,
    ensure_counts,
    frequent_ids,
    has_current_count,
)
from rollbook.registry.derived import (
    DERIVED_TABLES,
    RegistryOutputs,
    write_derived_tables,
)
from rollbook.registry.enrollments import valid_enrollments
from rollbook.registry.tables import ENROLLMENTS, REGISTRY, STUDENTS
from rollbook.session import run_concurrently
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, Release
from tests.odd_registry import write_edge_case_registry
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    collect_rows,
    rows_read,
    stop,
    write_file,
    write_registry,
)

COUNT_ADJUSTING_JOBS = (
    insert_enrollment_batches,
    delete_enrollments_by_key,
    delete_courses_cascade,
    delete_students_cascade,
    merge_enrollment_changes,
)
OTHER_JOBS = (
    swap_misfiled_names,
    admit_applications,
    atomic_age_increment,
    deactivate_lapsed_students,
    delete_programs_set_null,
    merge_duplicate_parents,
    load_enrollments,
    quarantine_students,
    rebuild_registry,
)


def store_derived_tables(spark, registry_dir: str) -> None:
    inputs = Inputs(spark, registry_dir)
    outputs = Outputs(spark, registry_dir)
    ensure_counts(inputs, outputs, ALL_COUNTS)
    write_derived_tables(inputs, outputs, *DERIVED_TABLES)
    outputs.publish()


def find_stale_tables(spark, registry_dir: str) -> list[str]:
    """Return the names of stored derived tables that differ from a full rebuild."""
    inputs = Inputs(spark, registry_dir)
    valid_df = valid_enrollments(inputs.read(ENROLLMENTS))
    rebuilt = {count.name: count.count(valid_df) for count in ALL_COUNTS}
    rebuilt |= {
        table.name: table.build(inputs.read(table.base)) for table in DERIVED_TABLES
    }
    names = [name for name in rebuilt if name in inputs.release]

    def is_stale(name: str) -> bool:
        return collect_multiset(inputs.release.read(name)) != collect_multiset(
            rebuilt[name]
        )

    return [
        name
        for name, stale in zip(names, run_concurrently(spark, is_stale, names))
        if stale
    ]


def test_derived_tables_match_full_rebuild_after_each_write_job(spark, tmp_path):
    registry_dir = write_edge_case_registry(tmp_path, seed=2)
    store_derived_tables(spark, registry_dir)
    for job in (*COUNT_ADJUSTING_JOBS, *OTHER_JOBS):
        with pytest.MonkeyPatch.context() as patch:
            if job in COUNT_ADJUSTING_JOBS:
                patch.setattr(counts, "valid_enrollments", stop)
            job(spark, registry_dir, registry_dir)
        assert (job.__name__, find_stale_tables(spark, registry_dir)) == (
            job.__name__,
            [],
        )
    release = Release(spark, registry_dir)
    assert all(table.name in release for table in DERIVED_TABLES)
    assert all(
        has_current_count(release, count, release.stamp("enrollments"))
        for count in ALL_COUNTS
    )
    for spec in REGISTRY:
        assert spark.read.parquet(*release.paths(spec.name)).columns == spec.columns


def test_purged_student_is_removed_from_all_release_tables(spark, school_dir):
    names = {1: "Ana", 3: "Eva"}
    students = [
        (n, names[n], "Sol", names[n], 20, n == 1, None, None, "@handle") for n in names
    ]
    write_file(Path(school_dir) / "students.parquet", STUDENTS, students)
    enrollments = [
        (student_id, 1, term) for student_id in (1, 3) for term in ("24S1", "85S20")
    ]
    write_file(Path(school_dir) / "enrollments.parquet", ENROLLMENTS, enrollments)
    load_enrollments(spark, school_dir, school_dir)
    run_reporting_suite(spark, school_dir, school_dir)
    store_derived_tables(spark, school_dir)

    delete_students_cascade(spark, school_dir, school_dir)
    release = Release(spark, school_dir)
    for name in release.table_names:
        rows = [row.asDict() for row in release.read(name).collect()]
        assert not [
            r
            for r in rows
            if r.get("student_id") == 3 or r.get("full_name") == "Eva Sol"
        ]
    assert_rows(release.read("student_socials"), (1, "@handle", None))
    assert_rows(release.read("per_course"), (1, 1))


def test_interrupted_maintenance_resumes_without_repeating_writes(
    spark, tmp_path, output_dir
):
    registry_dir = write_registry(
        tmp_path,
        students=[
            {
                "student_id": 1,
                "first_name": "Ruiz,",
                "last_name": "Ana,",
                "twitter": "@one",
            },
            {"student_id": 2, "active": False, "instagram": "@two"},
        ],
        courses=[(1, "kept", None), (2, "impossible", 11)],
        student_languages=[(2, "ruso", "A1")],
        enrollments=[(1, 1, "24S1"), (1, 2, "24S1"), (2, 1, "24S1"), (1, 1, "85S20")],
        enrollment_changes=[
            (1, 1, "delete", 1, 1, "24S1"),
            (2, 1, "insert", 1, 1, "24s2 "),
        ],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(maintenance, "purge_students", stop)
        maintain_registry(spark, registry_dir, output_dir)
    assert find_stale_tables(spark, output_dir) == []
    for _ in range(2):
        assert_rows(
            maintain_registry(spark, registry_dir, output_dir),
            ("per_course", None, 1, None, None, 1),
            ("top_courses", None, 1, None, None, 1),
            ("per_student_term", 1, None, "24S2", None, 1),
            ("per_term", None, None, "24S2", None, 1),
            ("enrollments_by_course", 1, 1, "24S2", None, None),
            ("students_by_name", 1, None, None, "Ana, Ruiz", None),
            ("student_socials", 1, None, None, None, None),
        )
    release = Release(spark, output_dir)
    assert collect_rows(release.read("student_languages")) == []
    assert_rows(release.read("enrollments_quarantine"), (1, 1, "85S20", 1, "term"))


def test_maintenance_skips_enrollment_revalidation_until_next_write(
    spark, school_dir, output_dir
):
    with pytest.MonkeyPatch.context() as patch:
        for module in (cascades, derived):
            patch.setattr(module, "valid_enrollments", stop)
        maintain_registry(spark, school_dir, output_dir)
    outputs = RegistryOutputs(spark, output_dir)
    sorted_copy = collect_multiset(outputs.read("enrollments_by_course"))
    outputs.append("enrollments", outputs.read("enrollments"))
    outputs.publish()
    assert (
        len(sorted_copy) == 9
        and collect_multiset(outputs.read("enrollments_by_course")) == sorted_copy
    )


def test_maintenance_reuses_stored_counts_to_avoid_extra_scans(
    spark, tmp_path, full_schedules
):
    edge_case_rows = [
        (1, 1, "24s1 "),
        (None, 1, "24S1"),
        (1, None, "24S1"),
        (1, 1, None),
        (1, 1, ""),
    ]
    students = [(1, True), (2, False), (2, False), (3, None)]
    registry_dir = write_registry(
        tmp_path,
        students=[
            {"student_id": student_id, "active": active}
            for student_id, active in students
        ],
        courses=[(1, None, None), (2, "impossible", 11), (2, "impossible", 11)],
        enrollments=full_schedules + edge_case_rows,
        enrollment_changes=[
            (1, 1, "delete", 1, 1, "24S1"),
            (2, 1, "insert", 1, 1, "25S1"),
        ],
    )
    results = []
    num_rows_read = rows_read(
        spark, lambda: results.append(maintain_registry(spark, registry_dir))
    )
    scan_budget = {
        "load": 3,
        "counts": 2,
        "merge": 3,
        "deletes": 2 * 2,
        "sorted copies": 4 * 2,
    }
    assert round(num_rows_read / len(full_schedules)) <= sum(scan_budget.values())
    assert_matches_sql(maintain_registry, results[0], registry_dir)


def test_frequent_ids_detects_hot_keys_regardless_of_term_distribution(spark, tmp_path):
    uniform_rows = [
        (1, course_id, term) for course_id in range(1, 21) for term in TERMS
    ]
    skewed_rows = [(2, course_id, TERMS[0]) for course_id in range(1, 645)]
    skewed_rows += [
        (2, course_id, term) for course_id in range(1, 5) for term in TERMS[1:]
    ]
    hot_course_rows = [(student_id, 0, "24S1") for student_id in range(3, 2403)]
    registry_dir = write_registry(
        tmp_path, enrollments=uniform_rows + skewed_rows + hot_course_rows
    )
    store_derived_tables(spark, registry_dir)
    assert_rows(
        frequent_ids(Release(spark, registry_dir), "student_id", 0.2), (1,), (2,)
    )
    assert_rows(frequent_ids(Release(spark, registry_dir), "course_id", 0.2), (0,))


def test_delete_still_checks_for_skew_from_duplicates_excluded_from_counts(
    spark, tmp_path, monkeypatch
):
    registry_dir = write_registry(tmp_path, enrollments=[(1, 1, "24S1")] * 100)
    delete_courses_cascade(spark, registry_dir, registry_dir)
    monkeypatch.setattr(joins, "frequent_values", stop)
    with pytest.raises(Stopped):
        delete_courses_cascade(spark, registry_dir, registry_dir)
