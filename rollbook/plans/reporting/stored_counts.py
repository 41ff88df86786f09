"""Counts of valid enrollments, materialized for frequent reads."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import terms_of_year
from rollbook.operators.counts import StoredCount
from rollbook.operators.joins import union_all
from rollbook.registry.counts import (
    BASE_COUNTS,
    HEADLINE_COUNTS,
    PER_CLASS,
    PER_COURSE,
    PER_STUDENT_TERM,
    PER_TERM,
    adjust_counts,
    ensure_counts,
    has_current_count,
    record_count_source,
    compute_counts,
    union_headline_counts,
    write_counts,
    write_headline_counts,
)
from rollbook.registry.enrollments import (
    KEY,
    apply_net_changes,
    get_valid_changes,
    effective_changes,
    well_formed,
)
from rollbook.registry.tables import ENROLLMENT_CHANGES, ENROLLMENTS
from rollbook.session import run_steps_concurrently
from rollbook.sources.backlog import Backlog
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.sources.sizing import sized_by

APPLIED_CHANGES = "applied_enrollment_changes"
APPLIED_FILES = "applied_enrollment_files"
DRIFT = "count_drift"


@sized_by(ENROLLMENTS)
def enrollments_per_course(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return ``per_course``. A student who retakes a course counts once per term."""
    return _materialize_count(
        PER_COURSE, Inputs(spark, input_dir), Outputs(spark, output_dir)
    )


@sized_by(ENROLLMENTS)
def load_per_student(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return ``per_student_term``: each student's number of courses in each term."""
    return _materialize_count(
        PER_STUDENT_TERM, Inputs(spark, input_dir), Outputs(spark, output_dir)
    )


@sized_by(ENROLLMENTS)
def occupancy_per_term(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return ``per_term``, which counts enrollments rather than distinct students."""
    return _materialize_count(
        PER_TERM, Inputs(spark, input_dir), Outputs(spark, output_dir)
    )


@sized_by(ENROLLMENTS)
def current_year_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    today: date = date(2024, 10, 15),
) -> DataFrame:
    """Count each course's enrollments in the year of ``today``.

    The stored ``per_class`` table covers all terms, so it is recomputed only when the enrollments
    change, not at year rollover. The year filter prunes the files of other terms.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    if not has_current_count(outputs, PER_CLASS, inputs.fingerprint(ENROLLMENTS)):
        _materialize_count(PER_CLASS, inputs, outputs)
    year_counts = outputs.read(PER_CLASS.name).filter(
        F.col("term").isin(terms_of_year(today.year))
    )
    return PER_COURSE.roll_up(PER_CLASS, year_counts)


@sized_by(ENROLLMENTS, ENROLLMENT_CHANGES)
def refresh_stored_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the three stored counts from the change feed and return their union.

    A full count runs only when the output directory has no counts for this export. Later runs
    apply the net changes from new feed files. The applied files and changes are published with the
    counts, so retries are idempotent and nothing is written when there are no new files.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    fingerprint = f"{inputs.fingerprint(ENROLLMENTS)} with {APPLIED_CHANGES}"
    needs_reset = not all(
        has_current_count(outputs, spec, fingerprint) for spec in HEADLINE_COUNTS
    )
    if needs_reset:
        outputs.withdraw(APPLIED_CHANGES)
        outputs.withdraw(APPLIED_FILES)
    backlog = Backlog(inputs, ENROLLMENT_CHANGES, outputs, APPLIED_FILES)

    def publish_initial_counts() -> None:
        if needs_reset:
            ensure_counts(inputs, outputs, HEADLINE_COUNTS)
        if outputs.unpublished:
            outputs.publish()

    def compute_net_changes() -> DataFrame:
        snapshot = well_formed(inputs.read(ENROLLMENTS))
        changes = get_valid_changes(backlog.read())
        return effective_changes(outputs, APPLIED_CHANGES, snapshot, changes)

    if not backlog:
        publish_initial_counts()
        return union_headline_counts(outputs)

    _, net_changes = run_steps_concurrently(
        spark, publish_initial_counts, compute_net_changes
    )
    update_counts = partial(adjust_counts, outputs, HEADLINE_COUNTS)
    run_steps_concurrently(
        spark,
        partial(
            apply_net_changes, outputs, APPLIED_CHANGES, net_changes, update_counts
        ),
        partial(backlog.mark_taken, outputs),
    )
    record_count_source(outputs, HEADLINE_COUNTS, fingerprint)
    outputs.publish()
    return union_headline_counts(outputs)


@sized_by(ENROLLMENTS)
def repair_stored_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile a directory's three stored counts with its enrollments and repair any drift.

    Publishes the corrected counts and ``count_drift``, which lists each missing, surplus or wrong
    group with its stored and actual totals. If a count table is absent, all of its groups are
    reported as missing.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    actual_counts = compute_counts(inputs.read(ENROLLMENTS), BASE_COUNTS)
    write_headline_counts(outputs, actual_counts, inputs.fingerprint(ENROLLMENTS))

    def compute_drift(spec: StoredCount) -> DataFrame:
        input_release = inputs.release
        repaired = outputs.read(spec.name)
        stored = (
            input_release.read(spec.name)
            if spec.name in input_release
            else repaired.limit(0)
        )
        return spec.drift(stored, repaired).withColumn("count_name", F.lit(spec.name))

    drift_type = (
        F.when(F.col("stored_total") == 0, "missing")
        .when(F.col("actual_total") == 0, "surplus")
        .otherwise("wrong")
    )
    drift = union_all(map(compute_drift, HEADLINE_COUNTS))
    columns = (
        "count_name",
        *KEY,
        "stored_total",
        "actual_total",
        drift_type.alias("finding"),
    )
    outputs.write(DRIFT, drift.select(*columns))
    outputs.publish()
    return outputs.read(DRIFT)


def _materialize_count(
    spec: StoredCount, inputs: Inputs, outputs: Outputs
) -> DataFrame:
    counts = compute_counts(inputs.read(ENROLLMENTS), [spec])
    write_counts(outputs, counts, inputs.fingerprint(ENROLLMENTS))
    outputs.publish()
    return outputs.read(spec.name)
