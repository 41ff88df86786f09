"""Tests for the file layout of sorted and partitioned tables."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from rollbook.plans.governance.audit import audit_trail
from rollbook.plans.lookups.layouts import (
    get_class_roster,
    lookup_students_by_name,
    write_course_term_copy,
    write_students_by_name,
)
from rollbook.plans.lookups.views import active_student_summary
from rollbook.registry.derived import ENROLLMENTS_BY_COURSE
from rollbook.sources.outputs import Release
from tests.support import (
    assert_matches_sql,
    final_plan,
    collect_rows,
    settings,
    write_registry,
)


def test_skewed_course_is_split_across_sorted_non_overlapping_files(
    spark, tmp_path, output_dir
):
    enrollments = [
        (n, 7 if n % 2 else n % 100, f"24S{n % 3 % 2 + 1}") for n in range(8000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_course_term_copy(
            spark, write_registry(tmp_path, enrollments=enrollments), output_dir
        )
    release = Release(spark, output_dir)
    paths = sorted(Path(release.paths(ENROLLMENTS_BY_COURSE.name)[0]).glob("*.parquet"))
    rows_by_file = [
        [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
        for path in paths
    ]
    assert all(rows == sorted(rows) and len(rows) < 2000 for rows in rows_by_file)
    assert all(lower[-1] < upper[0] for lower, upper in pairwise(rows_by_file))

    roster = get_class_roster(release, 2, "24s1")
    assert roster.count() == sum(row[1:] == (2, "24S1") for row in enrollments)
    assert "EqualTo(course_id,2), EqualTo(term,24S1)" in final_plan(roster)


def test_name_lookup_uses_predicate_pushdown(spark, school_dir, output_dir):
    write_students_by_name(spark, school_dir, output_dir)
    result = lookup_students_by_name(Release(spark, output_dir), "ANA Ruiz ")
    assert [row.student_id for row in result.collect()] == [1, 4]
    assert "EqualTo(name_key,ana ruiz)" in final_plan(result)


def test_active_student_summary_is_registered_as_view(spark, school_dir):
    active_student_summary(spark, school_dir)
    result = spark.sql(
        "SELECT full_name FROM active_student_summary WHERE student_id IN (2, 3)"
    )
    assert collect_rows(result) == [("Luis Peña",)]


def test_audit_trail_is_partitioned_by_day_and_idempotent(spark, odd_dir, output_dir):
    audit_trail(spark, odd_dir, output_dir)
    trail = audit_trail(spark, odd_dir, output_dir)
    assert_matches_sql(audit_trail, trail, odd_dir)
    expected_partitions = {
        f"log_day={day}" for (day,) in collect_rows(trail.select("log_day"))
    }
    partitions = [
        Path(path).name for path in Release(spark, output_dir).paths("audit_trail")
    ]
    assert partitions == sorted(expected_partitions)
