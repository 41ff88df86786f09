"""Tests for the outputs of the loading jobs."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollbook.plans.changes.deletes import delete_students_cascade
from rollbook.plans.loading import rebuild
from rollbook.plans.loading.enrollments import (
    insert_enrollment_batches,
    load_enrollments,
)
from rollbook.plans.loading.keys import assign_shared_sequence, link_new_programs
from rollbook.plans.loading.rebuild import rebuild_registry
from rollbook.plans.loading.students import admit_applications, quarantine_students
from rollbook.plans.quality import checks
from rollbook.registry.tables import APPLICATIONS, COURSES, ENROLLMENT_CHANGES, REGISTRY
from rollbook.sources.outputs import Outputs, Release
from tests.support import (
    Stopped,
    collect_multiset,
    collect_rows,
    stop,
    write_file,
    write_registry,
)


def read_all_tables(release: Release) -> dict[str, Counter]:
    return {name: collect_multiset(release.read(name)) for name in release.table_names}


def write_forms(data_dir: str, *applications: tuple) -> None:
    write_file(Path(data_dir) / "applications.parquet", APPLICATIONS, applications)


def test_rebuilt_registry_passes_checks_and_survives_interrupted_rerun(
    spark, small_dir, output_dir, monkeypatch
):
    rebuild_registry(spark, small_dir, output_dir)
    release = Release(spark, output_dir)
    for spec in REGISTRY:
        assert release.read(spec.name).dtypes == [
            (field.name, field.type) for field in spec.fields
        ]
    for check in ("required_values", "primary_keys", "unique_values", "foreign_keys"):
        assert getattr(checks, f"check_{check}")(spark, output_dir).isEmpty()

    original_validator = rebuild.judge_rows
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            rebuild,
            "judge_rows",
            lambda *args: stop() if args[-1] else original_validator(*args),
        )
        rebuild_registry(spark, small_dir, output_dir)
    assert Release(spark, output_dir).paths("programs") == release.paths("programs")
    rebuild_registry(spark, small_dir, output_dir)
    assert read_all_tables(Release(spark, output_dir)) == read_all_tables(release)


def test_invalid_and_duplicate_enrollments_are_quarantined(spark, tmp_path, output_dir):
    duplicates = [(1, 1, "13S2"), (1, 1, "13s2"), (1, 1, "13S2  ")]
    invalid_rows = [
        (3, 3, "85S20"),
        (3, 3, "85S20"),
        (1, None, "13S2"),
        (2, 9, "13S2"),
        (1, 9, "13S2"),
    ]
    data_dir = write_registry(
        tmp_path, students=[(1,)], courses=[(1,)], enrollments=duplicates + invalid_rows
    )
    load_enrollments(spark, data_dir, output_dir)
    assert read_all_tables(Release(spark, output_dir)) == {
        "enrollments": Counter([(1, 1, "13S2")]),
        "enrollments_quarantine": Counter(
            [
                (1, 1, "13S2", 2, "surplus_copy"),
                (3, 3, "85S20", 2, "bad_term"),
                (1, None, "13S2", 1, "missing_value"),
                (2, 9, "13S2", 1, "unknown_student"),
                (1, 9, "13S2", 1, "unknown_course"),
            ]
        ),
    }


def test_invalid_row_rejects_only_its_own_batch(spark, school_dir, output_dir):
    changes = [
        (1, 10, "insert", 5, 5, "26s1 "),
        (2, 20, "insert", 5, 5, "26S1"),
        (3, 30, "insert", 5, 1, "26S1"),
        (4, 30, "insert", 1, 1, "24S1"),
    ]
    write_file(
        Path(school_dir) / "enrollment_changes.parquet", ENROLLMENT_CHANGES, changes
    )
    insert_enrollment_batches(spark, school_dir, output_dir)
    release = Release(spark, output_dir)
    assert release.read("enrollments").count() == 13
    assert collect_rows(release.read("enrollments").filter("student_id = 5")) == [
        (5, 5, "26S1")
    ]
    assert dict(
        collect_rows(release.read("enrollment_batches").select("batch_id", "error"))
    ) == {
        10: None,
        20: None,
        30: "1 of 2 rows are bad, e.g. already_enrolled for student 1, course 1, term 24S1",
    }


def test_accepted_and_quarantined_students_reconcile_with_source(
    spark, odd_dir, output_dir
):
    quarantine_students(spark, odd_dir, output_dir)
    release = Release(spark, output_dir)
    accepted = release.read("students")
    rejected = release.read("students_quarantine")
    combined = accepted.union(rejected.filter("reasons <> ''").drop("reasons")).drop(
        "full_name"
    )
    assert collect_multiset(combined) == collect_multiset(
        spark.read.parquet(f"{odd_dir}/students.parquet")
    )


def test_admissions_are_idempotent_and_do_not_reuse_deleted_ids(spark, school_dir):
    write_forms(school_dir, (1, "Ivo", "Paz", "ivo@x.example", None, "18"))
    for _ in range(2):
        admit_applications(spark, school_dir, school_dir)
    students = Release(spark, school_dir).read("students")
    admitted = students.filter("student_id > 5").select(
        "student_id", "full_name", "active"
    )
    assert collect_rows(admitted) == [(6, "Ivo Paz", True)]

    outputs = Outputs(spark, school_dir)
    outputs.write("students", students.withColumn("active", F.col("student_id") < 5))
    outputs.publish()
    delete_students_cascade(spark, school_dir, school_dir)
    write_forms(school_dir, (2, "Uma", "Paz", "uma@x.example", None, "19"))
    assert admit_applications(spark, school_dir, school_dir).first().student_id == 7
    assert Release(spark, school_dir).notes["last_student_id"] == 7


def test_new_programs_keep_first_spelling(spark, school_dir, output_dir):
    names = {3: "NUEVO", 2: "Nuevo", 1: "ciencias ", 4: " "}
    write_forms(
        school_dir, *[{"application_id": n, "program_name": names[n]} for n in names]
    )
    link_new_programs(spark, school_dir, output_dir)
    release = Release(spark, output_dir)
    assert sorted(collect_rows(release.read("programs")))[1:] == [
        (2, "Ciencias"),
        (3, "Nuevo"),
    ]
    links = release.read("applications").select("application_id", "program_id")
    assert dict(collect_rows(links)) == {1: 2, 2: 3, 3: 3, 4: None}


def test_sequence_resumes_from_stored_value(spark, school_dir, output_dir):
    first_codes = collect_multiset(
        assign_shared_sequence(spark, school_dir, output_dir)
    )
    outputs = Outputs(spark, output_dir)
    assert outputs.notes["next_code"] == 1007
    outputs.publish(next_code=2000)
    write_file(
        Path(school_dir) / "courses.parquet", COURSES, [(0, "New", 1), (1, "Data I", 5)]
    )
    codes = collect_multiset(assign_shared_sequence(spark, school_dir, output_dir))
    assert codes == first_codes + Counter([("courses", 0, 2000)])
