"""Partition sizing tests. Task size is reduced so a few hundred rows count as a large table."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollbook.jobs import get_all_jobs
from rollbook.registry.enrollments import valid_enrollments
from rollbook.registry.tables import ENROLLMENTS
from rollbook.sources import sizing
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.sources.sizing import sized_session
from rollbook.sql_definitions import sql_definition
from tests.support import assert_matches_sql, collect_rows, settings, write_registry

SIZED_JOBS = [
    "delete_courses_cascade",
    "delete_students_cascade",
    "delete_enrollments_by_key",
    "course_retakes",
    "load_per_student",
    "enrollments_per_course",
    "occupancy_per_term",
    "refresh_stored_counts",
    "repair_stored_counts",
    "write_course_term_copy",
    "program_occupancy_trend",
    "cohort_retention",
    "student_profiles",
    "report_load_ranking",
    "run_reporting_suite",
    "report_latest_enrollment",
    "row_policy_load_ranking",
    "row_policy_rosters",
    "suggest_next_courses",
    "predict_inactive_students",
    "credit_load_ranking",
    "merge_duplicate_parents",
    "check_primary_keys",
    "merge_enrollment_changes",
    "approx_class_size_quantiles",
    "current_year_counts",
    "report_course_by_all_terms",
    "report_course_by_term",
    "top_courses_per_term",
    "top_courses",
    "forecast_course_demand",
    "check_foreign_keys",
    "load_enrollments",
    "rebuild_registry",
    "insert_enrollment_batches",
    "maintain_registry",
]
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_partition_size_stays_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 8192)

    def get_max_partition_size(num_rows: int) -> int:
        enrollments = [(n, n % 97, "24S1") for n in range(num_rows)]
        folder = write_registry(tmp_path / str(num_rows), enrollments=enrollments)
        session = sized_session(Inputs(spark, folder), ENROLLMENTS)
        valid_df = valid_enrollments(Inputs(session, folder).read(ENROLLMENTS))
        sizes = [
            size
            for _, size in collect_rows(
                valid_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert sum(sizes) == num_rows
        return max(sizes)

    assert get_max_partition_size(60_000) < 1.3 * get_max_partition_size(15_000)


def test_sized_session_inherits_caller_config_without_mutating_it(
    spark, odd_dir, monkeypatch
):
    assert sized_session(Inputs(spark, odd_dir), ENROLLMENTS) is spark
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    with settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: "1KB",
            SHUFFLE_PARTITIONS_KEY: 20_000,
            "fs.example.region": "north",
        },
    ):
        original_conf = spark.conf.getAll
        sized_conf = sized_session(
            Inputs(spark, odd_dir), ENROLLMENTS, growth=100
        ).conf.getAll
        assert spark.conf.getAll == original_conf
    assert (
        sized_conf[MAX_PARTITION_BYTES_KEY],
        sized_conf[SHUFFLE_PARTITIONS_KEY],
    ) == ("1024", "20000")
    assert sized_conf["fs.example.region"] == "north"


def test_input_size_uses_published_table_instead_of_export(spark, tmp_path):
    outputs = Outputs(spark, write_registry(tmp_path))
    outputs.write(
        ENROLLMENTS.name,
        spark.range(10_000).select(F.xxhash64("id").alias("course_id")),
    )
    outputs.publish()
    assert Inputs(spark, str(tmp_path)).size(ENROLLMENTS) > 80_000


@pytest.mark.parametrize("name", SIZED_JOBS)
def test_large_input_increases_partitions_with_same_result(
    spark, odd_dir, monkeypatch, name
):
    job = get_all_jobs()[name]
    task_bytes = Path(odd_dir, "enrollments.parquet").stat().st_size // 2
    with monkeypatch.context() as patch, settings(spark, {SHUFFLE_PARTITIONS_KEY: 1}):
        patch.setattr(sizing, "TASK_BYTES", task_bytes)
        result = job(spark, odd_dir)
    assert int(result.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY)) == task_bytes
    assert int(result.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)) > 1
    if sql_definition(job):
        assert_matches_sql(job, result, odd_dir)
    else:
        expected = sorted(collect_rows(job(spark, odd_dir)))
        assert sorted(collect_rows(result)) == [pytest.approx(row) for row in expected]
