"""Event activity reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.json_text import json_scalar
from rollbook.operators.history import (
    build_timeline,
    current_versions,
    count_active_per_day,
)
from rollbook.operators.joins import lookup
from rollbook.registry.events import ENTITY, ENTITY_ID, KIND, STUDENT_ENTITY
from rollbook.registry.tables import STUDENTS
from rollbook.registry.versions import read_event_writes
from rollbook.sources.inputs import Inputs


def daily_live_events(
    spark: SparkSession,
    input_dir: str,
    *,
    first_day: date = date(2025, 7, 1),
    last_day: date = date(2026, 1, 1),
) -> DataFrame:
    """Count the events of each kind that existed at the start of each day."""
    writes = read_event_writes(Inputs(spark, input_dir))
    parsed = (
        writes.withColumn(KIND, json_scalar("payload", KIND)).drop("payload").distinct()
    )
    daily_counts = count_active_per_day(
        build_timeline(parsed, "event_id"), KIND, first_day, last_day
    )
    return daily_counts.withColumnsRenamed(
        {"day": "snapshot_day", "live": "live_events"}
    )


def student_event_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count current events and distinct students by program and kind, for known students only."""
    inputs = Inputs(spark, input_dir)
    properties = {
        name: json_scalar("payload", name) for name in (KIND, ENTITY, ENTITY_ID)
    }
    writes = read_event_writes(inputs).withColumns(properties).drop("payload")
    per_student = (
        current_versions(writes, "event_id")
        .filter(F.col(ENTITY) == STUDENT_ENTITY)
        .groupBy(ENTITY_ID, KIND)
        .agg(F.count("*").alias("events"))
    )
    join_key = F.col("student_id").cast("string").alias(ENTITY_ID)
    return (
        lookup(
            per_student,
            inputs.read(STUDENTS).select(join_key, "program_id"),
            ENTITY_ID,
            "inner",
        )
        .groupBy("program_id", KIND)
        .agg(F.sum("events").alias("event_count"), F.count("*").alias("student_count"))
    )
