"""Search and view tests on synthetic students and applicants, with hand-computed results."""

import pytest

from rollbook.plans.lookups import searches
from rollbook.plans.lookups.views import student_profiles, students_with_program
from rollbook.plans.normalization.forms import normalize_applications
from rollbook.plans.normalization.linking import linked_applications
from rollbook.plans.normalization.migrations import split_surnames
from tests.support import assert_rows, write_registry


@pytest.fixture(scope="module")
def people_dir(tmp_path_factory) -> str:
    return write_registry(
        tmp_path_factory.mktemp("people"),
        programs=[(1, "Arte")],
        contacts=[(1, None, "555")],
        students=[
            (1, "Ana", "Peña", "ana@x.example", 20, True, 1, 1),
            (2, "ANA", "PEÑA ", "other@x.example", 20, False, 9),
            (3, "Eva", "Pena  de Sol", "eva@x.example"),
            (4, None, "Gil", ""),
        ],
        student_languages=[(1, "ruso", "A1"), (1, "RUSO ", "B2")],
        enrollments=[(1, 1, "24S1"), (1, 1, "24s1"), (1, 2, "25S1"), (2, 1, "85S20")],
        enrollment_changes=[
            (n, 1, "hold", s) for n, s in enumerate([1, 1, 4, 9, None])
        ],
        applications=[
            (10, "Ana", "Peña", "ANA@x.example ", "111"),
            (11, "Ana", "Peña", "new@x.example", "111"),
            (12, "Eva", "Pena  de Sol", "eva@x.example", "000000"),
            (13, "Luis", "Gil", "", "000000"),
            (14, "Noa", "Paz", "NEW@x.example"),
        ]
        * 2,
    )


def test_surname_search_is_case_insensitive_and_accent_sensitive(spark, people_dir):
    result = searches.find_students_by_surname(spark, people_dir, surname="peña")
    assert_rows(result, (1, "Ana Peña"), (2, "ANA PEÑA "))


def test_id_search_returns_one_row_per_requested_id(spark, people_dir):
    result = searches.find_students_by_id(spark, people_dir)
    assert_rows(result, (1, True, "Ana Peña"), (4, True, None), (9, False, None))


def test_email_search_ignores_blank_emails(spark, people_dir):
    result = searches.find_students_by_email(spark, people_dir).select(
        "student_id", "email"
    )
    assert_rows(result, (1, "ana@x.example"), (3, "eva@x.example"))


def test_full_name_search_excludes_students_with_applicant_email(spark, people_dir):
    result = searches.find_students_by_full_name(spark, people_dir)
    assert_rows(result, (10, "ana peña", 1, 2), (11, "ana peña", 2, 1))


def test_views_keep_students_without_known_program(spark, people_dir):
    assert_rows(
        students_with_program(spark, people_dir).drop("first_name", "last_name"),
        *[(1, 1, "Arte"), (2, 9, None), (3, None, None), (4, None, None)],
    )
    assert_rows(
        student_profiles(spark, people_dir).filter("student_id < 3"),
        (1, "Ana Peña", "Arte", "555", 1, 2, "25S1"),
        (2, "ANA PEÑA ", None, None, 0, 0, None),
    )


def test_surnames_are_split_on_first_run_of_spaces(spark, people_dir):
    result = split_surnames(spark, people_dir).filter("student_id > 1")
    assert_rows(
        result,
        (2, "ANA", "PEÑA", None),
        (3, "EVA", "PENA", "DE SOL"),
        (4, None, "GIL", None),
    )


def test_applications_are_linked_transitively_ignoring_placeholders(spark, people_dir):
    groups = linked_applications(spark, people_dir)
    assert_rows(groups, (10, 10, 3), (11, 10, 3), (14, 10, 3), (12, 12, 1), (13, 13, 1))


def test_each_application_normalizes_to_one_applicant_and_contact(spark, people_dir):
    non_empty_tables = normalize_applications(spark, people_dir).filter("row_count > 0")
    assert_rows(non_empty_tables, ("applicants", 5), ("contacts", 5))
