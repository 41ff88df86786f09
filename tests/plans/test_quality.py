"""Data quality and profiling tests on synthetic invalid rows, with hand-computed results."""

from datetime import datetime

from rollbook.plans.quality import checks
from rollbook.plans.quality.conversions import convert_application_fields, parse_terms
from rollbook.plans.quality.sparseness import sparse_column_profile
from tests.support import assert_rows, write_registry


def test_application_fields_are_cast_or_reported_as_invalid(spark, tmp_path):
    applications = [
        {"application_id": 1, "age_text": " +21", "signed_text": "2024-02-29"},
        {
            "application_id": 2,
            "age_text": "256",
            "signed_text": "2025-02-29",
            "phone": "1" * 21,
        },
        {"application_id": 3, "age_text": "2e1"},
    ]
    data_dir = write_registry(tmp_path, applications=applications * 2)
    assert_rows(
        checks.check_types(spark, data_dir),
        (2, "age_text", "out_of_range"),
        (2, "phone", "too_long"),
        (3, "age_text", "not_integer"),
    )
    assert_rows(
        convert_application_fields(spark, data_dir),
        (1, "1", 21, datetime(2024, 2, 29), 2024),
        (2, "2", None, None, None),
        (3, "3", None, None, None),
    )


def test_nulls_violate_not_null_but_pass_check_and_foreign_key_constraints(
    spark, tmp_path
):
    data_dir = write_registry(
        tmp_path,
        courses=[(1, "", 11), (2, "Arte", None)],
        students=[(1, "Ana", "Ruiz", None, 15, True, 9)],
        enrollments=[(1, 1, "13S2"), (4, 1, "85S20"), (None, 1, None)],
        app_event_writes=[(1, 1, "insert", "[1,]"), (2, 1, "delete", None)],
    )
    assert_rows(
        checks.check_required_values(spark, data_dir),
        ("courses", "credits", 2),
        ("enrollments", "student_id", None),
        ("enrollments", "term", None),
    )
    assert_rows(
        checks.check_row_rules(spark, data_dir),
        *[
            ("age", 1, "15"),
            ("credits", 1, "11"),
            ("term", 4, "85S20"),
            ("json", 1, "[1,]"),
        ],
    )
    assert_rows(
        checks.check_foreign_keys(spark, data_dir),
        ("students", "program_id", 1, 9),
        ("enrollments", "student_id", 4, 4),
    )


def test_uniqueness_checks_ignore_case_and_treat_nulls_as_equal(spark, tmp_path):
    data_dir = write_registry(
        tmp_path,
        enrollments=[
            (1, 1, "24S1"),
            (1, 1, "24s1 "),
            (1, 2, "24S1"),
            (1, None, "24S1"),
        ],
        contacts=[(1, None), (2, None), (3, "")],
        programs=[(1, "Arte"), (2, "ARTE "), (3, "Árte")],
    )
    assert_rows(
        checks.check_primary_keys(spark, data_dir),
        ("enrollments", 1, 1, "24s1", 2, "repeated"),
        ("enrollments", 1, None, "24s1", 1, "null_key"),
    )
    assert_rows(
        checks.check_unique_values(spark, data_dir),
        *[("contacts", n, None, 2) for n in (1, 2)],
        *[("programs", n, "arte", 2) for n in (1, 2)],
    )


def test_parse_terms_reports_each_distinct_raw_value(spark, tmp_path):
    terms = ["24s2 ", "24s2 ", "13S2", "85S20", None]
    assert_rows(
        parse_terms(
            spark,
            write_registry(tmp_path, enrollments=[(1, 1, term) for term in terms]),
        ),
        ("24s2 ", 2, True, 2024, 2, True),
        ("13S2", 1, True, 2013, 2, False),
        ("85S20", 1, False, None, None, None),
        (None, 1, None, None, None, None),
    )


def test_sparse_profile_covers_all_tables_and_deduplicates_redelivered_records(
    spark, tmp_path
):
    data_dir = write_registry(
        tmp_path,
        app_event_writes=[(1, 1, "insert", "{}"), *[(2, 1, "delete", None)] * 3],
        enrollment_changes=[(1, 1, "insert", 1, None, "24S1")] * 2,
        catalog_objects=[(1, None, "campus", "database")],
        object_dependencies=[(1, None), (1, None), (1, 2)],
    )
    assert_rows(
        sparse_column_profile(spark, data_dir),
        ("app_event_writes", "payload", 2, 1, False),
        ("enrollment_changes", "student_id", 1, 0, False),
        ("enrollment_changes", "course_id", 1, 1, True),
        ("enrollment_changes", "term", 1, 0, False),
        ("catalog_objects", "parent_id", 1, 1, True),
        ("object_dependencies", "referenced_id", 3, 2, True),
    )
