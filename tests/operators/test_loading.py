"""Tests for atomic inserts. All personal data is synthetic."""

import pytest
from pyspark.sql import functions as F

from rollbook.operators.constraints import ConstraintViolation
from rollbook.operators.deletes import delete_rows
from rollbook.operators.loading import insert_rows
from rollbook.registry.tables import COURSES, ENROLLMENTS, PROGRAMS, REGISTRY, STUDENTS
from tests.support import create_df, collect_rows

NEW_STUDENT_SCHEMA = (
    "student_id bigint, first_name string, last_name string, email string, age smallint"
)


@pytest.fixture
def tables(spark):
    rows = {
        "programs": [(1, "Arte")],
        "courses": [(1, "Dibujo", 6), (2, "dibujo", 99)],
        "students": [(1, "Ana", "Ruiz", None, 20, True, 1)],
    }
    return {
        spec.name: create_df(spark, spec.supplied_schema, rows.get(spec.name, []))
        for spec in REGISTRY
    }


def test_insert_applies_defaults_computed_columns_and_normalization(spark, tables):
    student_df = create_df(
        spark, NEW_STUDENT_SCHEMA, [(2, "Eva", "Sol", "eva@x.example", 16)]
    )
    tables["students"] = insert_rows(
        tables["students"], student_df, STUDENTS, tables
    ).table
    enrollment_df = create_df(spark, ENROLLMENTS.supplied_schema, [(2, 1, "13s2  ")])
    tables["enrollments"], _ = insert_rows(
        tables["enrollments"], enrollment_df, ENROLLMENTS, tables
    )

    updated_tables = delete_rows(
        tables, REGISTRY, PROGRAMS.name, F.col("program_id") == 1
    )
    result_df = updated_tables["students"].select("full_name", "active", "program_id")
    assert sorted(collect_rows(result_df)) == [
        ("Ana Ruiz", True, None),
        ("Eva Sol", True, None),
    ]
    assert collect_rows(updated_tables["enrollments"]) == [(2, 1, "13S2")]


def test_existing_violations_do_not_block_valid_inserts(spark, tables):
    course_df = create_df(spark, COURSES.supplied_schema, [(3, "Teatro", 10)])
    result_df, inserted_df = insert_rows(tables["courses"], course_df, COURSES, tables)
    assert (result_df.count(), collect_rows(inserted_df)) == (3, [(3, "Teatro", 10)])


@pytest.mark.parametrize(
    ("spec", "row", "rule"),
    [
        (ENROLLMENTS, (1, 1, "85S20"), "term"),
        (ENROLLMENTS, (1, 7, "24S1"), "course"),
        (COURSES, (1, "Teatro", 1), "repeated_key"),
        (PROGRAMS, (2, "ARTE "), "repeated_program_name"),
        (STUDENTS, (2, "Eva", "Sol", None, 20, True), "repeated_email"),
        (STUDENTS, (2, "Eva", "Sol", "e", 20, None), "required"),
    ],
)
def test_insert_rejects_invalid_row_and_reports_violated_rule(
    spark, tables, spec, row, rule
):
    with pytest.raises(ConstraintViolation, match=f"{{'{rule}': 1}}"):
        insert_rows(
            tables[spec.name],
            create_df(spark, spec.supplied_schema, [row]),
            spec,
            tables,
        )
