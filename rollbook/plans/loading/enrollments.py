"""Load enrollments with row-level rejection or in atomic batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup, mark_present, bloom_prefilter
from rollbook.operators.loading import (
    SURPLUS_COPY,
    deduplicate_with_counts,
    write_judged,
)
from rollbook.registry.derived import RegistryOutputs
from rollbook.registry.enrollments import KEY, well_formed, with_rejection_reason
from rollbook.registry.tables import COURSES, ENROLLMENT_CHANGES, ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.scratch import materialize
from rollbook.sources.sizing import sized_by


@sized_by(ENROLLMENTS, STUDENTS)
def load_enrollments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the enrollment export, quarantining invalid rows instead of failing the load.

    Publishes ``enrollments`` with one row per valid key, and ``enrollments_quarantine`` with
    invalid keys and duplicates. Returns every distinct key with its row count and status.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    deduplicated = deduplicate_with_counts(inputs.read(ENROLLMENTS), ENROLLMENTS)
    validated = with_rejection_reason(
        deduplicated, inputs.read_all(STUDENTS, COURSES), "reason"
    )
    written = write_judged(outputs, ENROLLMENTS, validated)
    outputs.publish()
    status = F.coalesce("reason", F.lit("loaded")).alias("status")
    return written.select(*KEY, "copies", status).filter(
        F.col("status") != SURPLUS_COPY
    )


@sized_by(ENROLLMENTS, ENROLLMENT_CHANGES)
def insert_enrollment_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append insert batches from the change feed, rejecting any batch with an invalid row.

    Each batch is validated independently against the pre-load tables. Publishes ``enrollments``
    with the accepted keys added, and ``enrollment_batches`` with every batch's status and an error
    message for each rejected batch.
    """
    inputs = Inputs(spark, input_dir)
    outputs = RegistryOutputs(spark, output_dir)
    inserts = materialize(_validate_inserts(inputs))
    outputs.write("enrollment_batches", _summarize_batches(inserts))
    batch_statuses = outputs.read("enrollment_batches")
    accepted_batches = batch_statuses.filter("accepted").select("batch_id")
    new_enrollments = (
        lookup(inserts, accepted_batches, "batch_id", "left_semi")
        .select(*KEY)
        .distinct()
    )
    outputs.insert(inputs, ENROLLMENTS, new_enrollments)
    outputs.follow_enrollments(inputs, new_enrollments.withColumn("delta", F.lit(1)))
    outputs.publish()
    return batch_statuses.drop("error")


def _validate_inserts(inputs: Inputs) -> DataFrame:
    """Return one row per batch and key, with the insert count as ``copies`` and any ``fault``."""
    inserts = inputs.read(ENROLLMENT_CHANGES).filter(F.col("change_kind") == "insert")
    distinct_inserts = (
        inserts.select("change_id", "batch_id", *KEY).distinct().drop("change_id")
    )
    parents = inputs.read_all(STUDENTS, COURSES)
    validated = with_rejection_reason(
        deduplicate_with_counts(distinct_inserts, ENROLLMENTS), parents, "fault"
    )
    incoming_keys = well_formed(inserts).select(*KEY)
    existing_keys = bloom_prefilter(
        well_formed(inputs.read(ENROLLMENTS)), incoming_keys
    ).distinct()
    rejection_reason = F.coalesce(
        "fault",
        F.when(F.col("taken"), "already_enrolled"),
        F.when(F.col("copies") > 1, "repeated_in_batch"),
    )
    return (
        mark_present(validated, existing_keys, "taken")
        .withColumn("fault", rejection_reason)
        .drop("taken")
    )


def _summarize_batches(inserts: DataFrame) -> DataFrame:
    is_invalid = F.isnotnull("fault")
    row_error = F.format_string("%s for student %d, course %d, term %s", "fault", *KEY)
    batches = inserts.groupBy("batch_id").agg(
        F.sum("copies").alias("batch_rows"),
        F.sum(F.when(is_invalid, F.col("copies")).otherwise(0)).alias("bad_rows"),
        F.min(F.when(is_invalid, row_error)).alias("example"),
    )
    is_accepted = F.col("bad_rows") == 0
    batch_error = F.format_string(
        "%d of %d rows are bad, e.g. %s", "bad_rows", "batch_rows", "example"
    )
    status_columns = {
        "accepted": is_accepted,
        "error": F.when(~is_accepted, batch_error),
    }
    return batches.withColumns(status_columns).drop("example")
