"""Tests for the persisted output of the update, delete and merge jobs."""

from pathlib import Path

import pytest

from rollbook.plans.changes.credits import (
    guarded_credit_raise,
    savepoint_credit_update,
    staged_credit_updates,
)
from rollbook.plans.changes.deletes import (
    blocked_key_changes,
    delete_courses_cascade,
    delete_enrollments_by_key,
    delete_programs_set_null,
    delete_students_cascade,
)
from rollbook.plans.changes.duplicates import merge_duplicate_parents
from rollbook.plans.changes.merges import merge_enrollment_changes, upsert_contacts
from rollbook.plans.changes.students import (
    atomic_age_increment,
    deactivate_lapsed_students,
    swap_misfiled_names,
)
from rollbook.plans.quality.checks import check_foreign_keys
from rollbook.plans.reporting.stored_counts import load_per_student
from rollbook.registry.counts import HEADLINE_COUNTS
from rollbook.registry.tables import COURSES, STUDENTS
from rollbook.sources.outputs import Release
from tests.odd_registry import write_edge_case_registry
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_multiset,
    collect_rows,
    write_file,
    write_registry,
)


def read_column_values(release: Release, table: str, column: str) -> list:
    df = release.read(table)
    return [
        value for _, value in sorted(collect_rows(df.select(df.columns[0], column)))
    ]


def read_update_statuses(release: Release) -> list[tuple[str, int]]:
    return [
        (step["status"], step["matched_rows"])
        for step in release.notes["credit_updates"]
    ]


def test_credit_increase_within_row_limit_is_published(spark, school_dir, output_dir):
    result_df = guarded_credit_raise(spark, school_dir, output_dir, max_rows=2)
    assert_matches_sql(guarded_credit_raise, result_df, school_dir)
    release = Release(spark, output_dir)
    assert read_column_values(release, "courses", "credits") == [6, 10, 10, 1, 3]
    assert read_update_statuses(release) == [("committed", 2)]


@pytest.mark.parametrize(
    ("word", "status"), [("data", "too_many_rows"), ("c", "rule_broken")]
)
def test_rejected_credit_increase_records_status_without_writing_tables(
    spark, school_dir, output_dir, word, status
):
    guarded_credit_raise(spark, school_dir, output_dir, word=word, max_rows=1)
    release = Release(spark, output_dir)
    assert release.table_names == [] and read_update_statuses(release) == [(status, 2)]


def test_rolled_back_step_is_never_written(spark, tmp_path, output_dir):
    courses = [(2, "a", None), (3, "b", 5), (4, "c", 5), (7, "d", 5)]
    registry_dir = write_registry(tmp_path, courses=courses)
    result_df = savepoint_credit_update(spark, registry_dir, output_dir)
    assert_matches_sql(savepoint_credit_update, result_df, registry_dir)
    release = Release(spark, output_dir)
    assert read_column_values(release, "courses", "credits") == [None, 6, 5, 5]
    assert read_update_statuses(release) == [("committed", 2), ("rolled_back", 1)]
    assert release.unused_paths() == []


def test_rejected_step_does_not_block_later_steps(spark, school_dir, output_dir):
    result_df = staged_credit_updates(spark, school_dir, output_dir)
    assert_matches_sql(staged_credit_updates, result_df, school_dir)
    release = Release(spark, output_dir)
    assert read_column_values(release, "courses", "credits") == [6, 9, 10, 2, 5]
    assert read_update_statuses(release) == [
        ("committed", 2),
        ("rule_broken", 2),
        ("committed", 2),
    ]


@pytest.mark.parametrize(
    ("ages", "final_ages", "failed"),
    [
        ([15, 30], [17, 31], []),
        ([254, 30], [255, 30], ["second"]),
        ([255, 30], [255, 30], ["first", "second"]),
    ],
)
def test_age_increment_is_atomic(spark, tmp_path, output_dir, ages, final_ages, failed):
    students = [
        {"student_id": student_id, "age": age} for student_id, age in zip((5, 6), ages)
    ]
    registry_dir = write_registry(tmp_path, students=students)
    result_df = atomic_age_increment(spark, registry_dir, output_dir)
    assert_matches_sql(atomic_age_increment, result_df, registry_dir)
    release = Release(spark, output_dir)
    assert read_column_values(release, "students", "age") == final_ages
    assert list(release.notes["age_errors"]) == failed
    assert all("rule 'age'" in error for error in release.notes["age_errors"].values())


def test_name_swap_recomputes_stored_full_name(spark, school_dir, output_dir):
    write_file(
        Path(school_dir) / "students.parquet",
        STUDENTS,
        [(1, "Ruiz,", "Ana"), (2, "Sol,")],
    )
    swap_misfiled_names(spark, school_dir, output_dir)
    assert read_column_values(Release(spark, output_dir), "students", "full_name") == [
        "Ana Ruiz",
        None,
    ]


def test_in_place_deletes_leave_no_orphans(spark, school_dir):
    delete_students_cascade(spark, school_dir, school_dir)
    delete_programs_set_null(spark, school_dir, school_dir)
    release = Release(spark, school_dir)
    assert read_column_values(release, "students", "program_id") == [None, None, None]
    assert read_column_values(release, "programs", "program_name") == ["Ciencias"]
    assert release.read("enrollments").count() == 9
    assert check_foreign_keys(spark, school_dir).isEmpty()
    assert spark.read.parquet(f"{school_dir}/enrollments.parquet").count() == 12


def test_existing_and_new_counts_match_full_recount_after_cascade_delete(
    spark, school_dir
):
    courses = [(1, "a", 5), (2, "b", None), (4, "c", 0)]
    write_file(Path(school_dir) / "courses.parquet", COURSES, courses)
    load_per_student(spark, school_dir, school_dir)
    delete_courses_cascade(spark, school_dir, school_dir)
    release = Release(spark, school_dir)
    assert read_column_values(release, "courses", "credits") == [5, None]
    assert collect_rows(release.read("enrollments_deleted")) == [(4, 4, "13S2")]
    for count in HEADLINE_COUNTS:
        assert collect_multiset(release.read(count.name)) == collect_multiset(
            count.count(release.read("enrollments"))
        )


@pytest.mark.parametrize(
    ("job", "is_change"),
    [
        (merge_enrollment_changes, "outcome <> 'kept'"),
        (upsert_contacts, "outcome <> 'unchanged'"),
        (deactivate_lapsed_students, "changed"),
    ],
)
def test_job_is_idempotent(spark, tmp_path, job, is_change):
    registry_dir = write_edge_case_registry(tmp_path, seed=2)
    options = {"cutoff": "29S2"} if job is deactivate_lapsed_students else {}
    assert (
        not job(spark, registry_dir, registry_dir, **options)
        .filter(is_change)
        .isEmpty()
    )
    assert job(spark, registry_dir, registry_dir, **options).filter(is_change).isEmpty()


def test_invalid_changes_are_deduplicated_and_quarantined(spark, tmp_path, output_dir):
    valid_change = (3, 1, "insert", 1, 1, "24S1")
    feed = [
        (1, 1, "hold", 1, 1, "24S1"),
        (2, 1, "insert", 1, 1, None),
        valid_change,
    ] * 2
    merge_enrollment_changes(
        spark, write_registry(tmp_path, enrollment_changes=feed), output_dir
    )
    release = Release(spark, output_dir)
    reasons = read_column_values(release, "enrollment_changes_quarantine", "reason")
    assert reasons == ["unknown_kind", "invalid_key"]
    assert collect_rows(release.read("enrollments")) == [valid_change[3:]]


def test_course_cascade_delete_preserves_unrelated_rows(spark, tmp_path, output_dir):
    retained_rows = [
        (1, 1, "24s1 "),
        (1, 1, "24S1"),
        (1, 1, "85S20"),
        (None, 1, "24S1"),
        (1, 9, "24S1"),
    ]
    deleted_rows = [(1, 2, "24S1"), (1, 2, "85S20")]
    courses = [(1, "a", 5), (2, "b", 0)]
    registry_dir = write_registry(
        tmp_path, courses=courses, enrollments=retained_rows + deleted_rows
    )
    assert_rows(
        delete_courses_cascade(spark, registry_dir, output_dir), (1, "24S1", 1, 2)
    )
    assert_rows(Release(spark, output_dir).read("enrollments"), *retained_rows)
    assert_rows(Release(spark, output_dir).read("enrollments_deleted"), *deleted_rows)


def test_delete_by_key_matches_normalized_keys_and_ignores_nulls(spark, tmp_path):
    registry_dir = write_registry(
        tmp_path,
        enrollments=[
            (1, 1, "24s1 "),
            (1, 1, "24S1"),
            (1, 1, "24S2"),
            (1, None, "24S1"),
        ],
        enrollment_changes=[
            (1, 1, "delete", 1, 1, "24S1"),
            (2, 1, "delete", 1, None, "24S1"),
        ],
    )
    assert_rows(
        delete_enrollments_by_key(spark, registry_dir),
        (1, 1, "24S2"),
        (1, None, "24S1"),
    )


def test_key_change_is_blocked_for_retired_program_with_students(spark, school_dir):
    assert_rows(blocked_key_changes(spark, school_dir), ("programs", 1, 2))


def test_merge_duplicate_parents_remaps_children_to_lowest_id_idempotently(
    spark, tmp_path
):
    emails = {1: "a@x.example", 2: "A@x.example ", 3: None, 4: None, 5: "", 6: " "}
    registry_dir = write_registry(
        tmp_path,
        programs=[(1, "Arte"), (2, "ARTE "), (3, "Árte")],
        courses=[(1, "Dibujo", 5), (2, "dibujo", 6)],
        students=[
            {"student_id": n, "email": emails[n], "program_id": 2} for n in emails
        ],
        enrollments=[(1, 1, "24S1"), (2, 2, "24s1"), (2, 2, "24s1"), (2, 1, "24S2")],
        student_languages=[(1, "ruso", "A1"), (2, "RUSO", "B2")],
    )
    assert_rows(
        merge_duplicate_parents(spark, registry_dir, registry_dir),
        ("programs", 2, 1, 6, 5),
        ("courses", 2, 1, 2, 2),
        ("students", 2, 1, 4, 3),
    )
    assert_rows(merge_duplicate_parents(spark, registry_dir, registry_dir))
    assert_rows(check_foreign_keys(spark, registry_dir))
    release = Release(spark, registry_dir)
    assert_rows(release.read("enrollments"), (1, 1, "24S1"), (1, 1, "24S2"))
    assert release.read("merged_ids").count() == 3
