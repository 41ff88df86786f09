"""Streaming jobs for the enrollment change feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup, bloom_prefilter, union_all
from rollbook.registry.counts import PER_COURSE, PER_STUDENT_TERM
from rollbook.registry.enrollments import (
    apply_net_changes,
    get_valid_changes,
    effective_changes,
    valid_enrollments,
    with_rejection_reason,
)
from rollbook.registry.tables import COURSES, ENROLLMENT_CHANGES, ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, get_partition_values
from rollbook.sources.sizing import sized_session
from rollbook.streaming.copies import deduplicate_across_batches
from rollbook.streaming.runner import AVAILABLE_NOW, Pace, run_stream

INITIAL_SNAPSHOT = "opening_enrollments"
COURSE_COUNTS = "live_course_counts"
STUDENT_LOADS = "live_student_loads"
DAILY_CHANGES = "live_term_changes"
VALIDATION = "enrollment_validation"
ACCEPTED = "accepted_enrollments"
REJECTED = "rejected_enrollments"


def stream_course_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain ``live_course_counts``, dropping courses with no enrollments.

    The initial snapshot is counted once. Each batch then applies its net changes, if any.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    snapshot = _ensure_initial_snapshot(inputs, outputs)
    if COURSE_COUNTS not in outputs:
        outputs.write(COURSE_COUNTS, PER_COURSE.count(snapshot))
        outputs.publish()

    def update_counts(net_changes: DataFrame) -> None:
        deltas = net_changes.filter(F.col("delta") != 0)
        if not deltas.isEmpty():
            outputs.write(
                COURSE_COUNTS, PER_COURSE.adjust(outputs.read(COURSE_COUNTS), deltas)
            )

    _stream_net_changes(COURSE_COUNTS, inputs, outputs, update_counts, pace)
    return outputs.read(COURSE_COUNTS)


def stream_student_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain ``live_student_loads`` for each student and term seen in the feed.

    Loads that fall to zero are retained so that downstream copies are corrected too. A batch
    rewrites only the affected term partitions.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    snapshot = _ensure_initial_snapshot(inputs, outputs)
    outputs.create(
        STUDENT_LOADS, PER_STUDENT_TERM.count(snapshot).schema, if_absent=True
    )
    group_columns = list(PER_STUDENT_TERM.group)

    def update_loads(net_changes: DataFrame) -> None:
        terms = get_partition_values(net_changes, "term")
        affected_keys = net_changes.select(*group_columns).distinct()
        term_filter = F.col("term").isin(terms)
        stored_loads = outputs.read(STUDENT_LOADS).filter(term_filter)
        new_keys = affected_keys.join(
            bloom_prefilter(stored_loads, affected_keys), group_columns, "left_anti"
        )
        candidates = bloom_prefilter(snapshot.filter(term_filter), affected_keys)
        initial_enrollments = lookup(candidates, new_keys, group_columns, "left_semi")
        deltas = union_all(
            [net_changes, initial_enrollments.withColumn("delta", F.lit(1))]
        )
        loads = PER_STUDENT_TERM.adjust(stored_loads, deltas, keep_zeros=True)
        outputs.append(STUDENT_LOADS, loads, "term", replacing=terms, arranged=True)

    _stream_net_changes(STUDENT_LOADS, inputs, outputs, update_loads, pace)
    return outputs.read(STUDENT_LOADS)


def stream_daily_term_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of requested adds and drops per day and term in ``live_term_changes``.

    A late record updates the totals for its event date. The table has at most forty rows per day,
    so it is rewritten in full.
    """
    outputs = Outputs(spark, output_dir)
    feed = Inputs(spark, input_dir).stream(ENROLLMENT_CHANGES, pace.batch_bytes)
    metrics = ("inserts", "deletes", "net_change")

    def update_daily_totals(batch_df: DataFrame) -> None:
        insert_flag = F.col("present").cast("bigint")
        deltas = deduplicate_across_batches(
            batch_df, "change_id", "changed_at", outputs, DAILY_CHANGES
        ).select(
            F.to_date("changed_at"),
            "term",
            insert_flag,
            1 - insert_flag,
            2 * insert_flag - 1,
        )
        deltas = deltas.toDF("change_day", "term", *metrics)
        outputs.create(DAILY_CHANGES, deltas.schema, if_absent=True)
        grouped = (
            outputs.read(DAILY_CHANGES).union(deltas).groupBy("change_day", "term")
        )
        outputs.write(
            DAILY_CHANGES, grouped.agg(*[F.sum(name).alias(name) for name in metrics])
        )

    run_stream(
        DAILY_CHANGES, get_valid_changes(feed), outputs, update_daily_totals, pace
    )
    return outputs.read(DAILY_CHANGES)


def stream_enrollment_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate each insert's values, term and foreign keys, and return all results so far.

    Each record is written once, with its status, to ``accepted_enrollments`` or
    ``rejected_enrollments``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    parent_tables = inputs.read_all(STUDENTS, COURSES)
    feed = inputs.stream(ENROLLMENT_CHANGES, pace.batch_bytes)
    inserts = feed.filter(F.col("change_kind") == "insert")
    columns_by_table = dict.fromkeys([ACCEPTED, REJECTED], [*feed.columns, "status"])

    def validate_and_route(batch_df: DataFrame) -> None:
        records = deduplicate_across_batches(
            batch_df, "change_id", "received_at", outputs, VALIDATION
        )
        validated_df = with_rejection_reason(records, parent_tables, "status").fillna(
            "accepted", ["status"]
        )
        target_table = F.when(F.col("status") == "accepted", ACCEPTED).otherwise(
            REJECTED
        )
        outputs.write_split(validated_df, target_table, columns_by_table, append=True)

    run_stream(VALIDATION, inserts, outputs, validate_and_route, pace)
    return union_all(map(outputs.read, columns_by_table)).select("change_id", "status")


def _ensure_initial_snapshot(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Return the initial snapshot of valid enrollments, partitioned by term.

    The snapshot is written once, when the first stream in the output directory starts.
    """
    if INITIAL_SNAPSHOT not in outputs:
        sized_inputs = Inputs(
            sized_session(inputs, ENROLLMENTS), str(inputs.release.folder)
        )
        outputs.write(
            INITIAL_SNAPSHOT,
            valid_enrollments(sized_inputs.read(ENROLLMENTS)),
            partition_by="term",
        )
    return outputs.read(INITIAL_SNAPSHOT)


def _stream_net_changes(
    name: str,
    inputs: Inputs,
    outputs: Outputs,
    update_fn: Callable[[DataFrame], None],
    pace: Pace,
) -> None:
    """Pass each batch's net changes to ``update_fn`` and store them in ``<name>_changes``."""

    def apply_batch(batch_df: DataFrame) -> None:
        changes_table = f"{name}_changes"
        net_changes = effective_changes(
            outputs, changes_table, outputs.read(INITIAL_SNAPSHOT), batch_df
        )
        apply_net_changes(outputs, changes_table, net_changes, update_fn)

    changes = get_valid_changes(inputs.stream(ENROLLMENT_CHANGES, pace.batch_bytes))
    run_stream(name, changes, outputs, apply_batch, pace)
