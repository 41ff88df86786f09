"""Tests that inserts into existing tables append files and never reuse keys."""

import pytest

from rollbook.plans.loading.courses import insert_requested_courses
from rollbook.plans.loading.enrollments import (
    insert_enrollment_batches,
    load_enrollments,
)
from rollbook.plans.loading.students import apply_student_defaults
from rollbook.plans.normalization.migrations import migrate_courses
from rollbook.sources.outputs import Outputs, Release
from tests.support import Stopped, assert_rows, create_df, stop, write_registry

REQUEST_SCHEMA = "request_id bigint, course_name string, credits smallint"


def test_course_inserts_assign_next_key_and_code_idempotently(spark, tmp_path):
    data_dir = write_registry(tmp_path, courses=[(3, "Arte", 5), (8, "Cine", 5)])
    migrate_courses(spark, data_dir, data_dir)
    outputs = Outputs(spark, data_dir)
    outputs.write(
        "migrated_courses", outputs.read("migrated_courses").filter("course_id = 3")
    )
    outputs.publish()
    expected = [
        (1, "Danza", 11, "bad_credits", None, None),
        (2, "Danza", 6, "inserted", 9, 1002),
        (3, "DANZA ", 6, "name_taken", None, None),
        (4, "arte", 6, "name_taken", None, None),
        (5, None, None, "bad_name", None, None),
        (6, "Ópera", 1, "inserted", 10, 1003),
    ]
    requests = create_df(spark, REQUEST_SCHEMA, [row[:3] for row in expected] * 2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Outputs, "publish", stop)
        insert_requested_courses(Outputs(spark, data_dir), requests)
    insert_requested_courses(
        Outputs(spark, data_dir), requests.filter("request_id < 4")
    )
    assert_rows(insert_requested_courses(Outputs(spark, data_dir), requests), *expected)

    release = Release(spark, data_dir)
    assert release.notes == {"last_course_id": 10, "next_course_code": 1004}
    courses = release.read("migrated_courses")
    assert_rows(
        courses, (3, "Arte", 5, 1000), (9, "Danza", 6, 1002), (10, "Ópera", 1, 1003)
    )


def test_batches_are_appended_without_rewriting_existing_files(spark, tmp_path):
    data_dir = write_registry(
        tmp_path,
        students=[(1,)],
        courses=[(1,)],
        enrollments=[(1, 1, "24S1")],
        enrollment_changes=[(1, 1, "insert", 1, 1, "13s2")],
    )
    load_enrollments(spark, data_dir, data_dir)
    original_paths = Release(spark, data_dir).paths("enrollments")
    insert_enrollment_batches(spark, data_dir, data_dir)
    release = Release(spark, data_dir)
    assert release.paths("enrollments")[:-1] == original_paths
    assert_rows(release.read("enrollments"), (1, 1, "24S1"), (1, 1, "13S2"))


def test_defaults_apply_to_omitted_columns_but_not_explicit_nulls(spark, tmp_path):
    data_dir = write_registry(tmp_path, students=[(1,)], applications=[(5,), (5,)])
    assert_rows(
        apply_student_defaults(spark, data_dir),
        ("students", 1, None, None, None),
        ("applications", 5, True, None, None),
    )
