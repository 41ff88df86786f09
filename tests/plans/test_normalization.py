"""Tests that normalization is lossless: joining the split tables reproduces the source."""

import pytest

from rollbook.functions.text import normalize_text
from rollbook.operators.constraints import ConstraintViolation
from rollbook.plans.normalization.forms import (
    explode_languages,
    extract_contacts,
    extract_program_lookup,
    normalize_applications,
)
from rollbook.plans.normalization.migrations import (
    migrate_courses,
    split_student_socials,
)
from rollbook.sources.outputs import Release
from tests.support import collect_multiset, collect_rows, write_registry


def test_contact_extraction_is_lossless(spark, odd_dir, output_dir):
    extract_contacts(spark, odd_dir, output_dir)
    release = Release(spark, output_dir)
    without_contacts = release.read("applications_without_contacts")
    joined = without_contacts.join(release.read("contacts"), "contact_id", "left")
    applications = spark.read.parquet(f"{odd_dir}/applications.parquet").distinct()
    assert collect_multiset(
        joined.select("application_id", "email", "phone")
    ) == collect_multiset(
        applications.select("application_id", normalize_text("email"), "phone")
    )


def test_student_socials_split_is_lossless(spark, odd_dir, output_dir):
    socials = split_student_socials(spark, odd_dir, output_dir)
    without_socials = Release(spark, output_dir).read("students_without_socials")
    students = spark.read.parquet(f"{odd_dir}/students.parquet")
    assert collect_multiset(
        without_socials.join(socials, "student_id", "left")
    ) == collect_multiset(students)


def test_invalid_languages_are_quarantined_with_position_and_reason(
    spark, tmp_path, output_dir
):
    application = {
        "application_id": 1,
        "languages": [None, ("ruso", None), ("Ruso", "A1"), (" ", "B2")],
    }
    explode_languages(
        spark,
        write_registry(tmp_path, applications=[application, application]),
        output_dir,
    )
    rejected = Release(spark, output_dir).read("applicant_languages_quarantine")
    assert sorted(collect_rows(rejected.select("position", "reason"))) == [
        (0, "missing_name"),
        (1, "missing_level"),
        (3, "missing_name"),
    ]


def test_conflicting_program_names_are_written_to_conflicts_table(
    spark, tmp_path, output_dir
):
    programs = [(1, "Arte"), (1, "ARTE "), (2, "Cine"), (2, "Teatro")]
    applications = [
        {
            "application_id": application_id,
            "program_id": program_id,
            "program_name": name,
        }
        for application_id, (program_id, name) in enumerate(programs)
    ]
    extract_program_lookup(
        spark, write_registry(tmp_path, applications=applications), output_dir
    )
    release = Release(spark, output_dir)
    assert collect_rows(release.read("program_lookup")) == [(1, "arte")]
    assert sorted(collect_rows(release.read("program_conflicts"))) == [
        (2, "cine", 1),
        (2, "teatro", 1),
    ]
    assert (
        "program_name" not in release.read("applications_without_program_names").columns
    )


def test_normalization_is_idempotent(spark, odd_dir, output_dir):
    runs = []
    for _ in range(2):
        normalize_applications(spark, odd_dir, output_dir)
        release = Release(spark, output_dir)
        runs.append(
            {name: collect_multiset(release.read(name)) for name in release.table_names}
        )
    assert runs[0] == runs[1]


def test_conflicting_applications_with_same_id_are_not_published(
    spark, tmp_path, output_dir
):
    data_dir = write_registry(tmp_path, applications=[(1, "Ana"), (1, "Eva")])
    with pytest.raises(ConstraintViolation, match="key of applicants"):
        normalize_applications(spark, data_dir, output_dir)
    assert Release(spark, output_dir).table_names == []


def test_migration_reports_violations_and_stores_sequence_state(
    spark, tmp_path, output_dir
):
    data_dir = write_registry(tmp_path, courses=[(9, "a", 11), (2, "b", None)])
    migrate_courses(spark, data_dir, output_dir)
    release = Release(spark, output_dir)
    assert collect_rows(release.read("migrated_courses_violations")) == [
        (9, "a", 11, 1001)
    ]
    assert release.notes == {"last_course_id": 9, "next_course_code": 1002}
