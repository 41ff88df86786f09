"""Streaming job for admission applications."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.registry.identity import identity_note_key, last_identity, with_identity
from rollbook.registry.tables import APPLICATIONS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.streaming.copies import deduplicate_across_batches
from rollbook.streaming.runner import AVAILABLE_NOW, Pace, run_stream

NUMBERED_APPLICATIONS = "numbered_applications"


def stream_application_identity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Assign each new application the next student ID and append it to ``numbered_applications``.

    The counter is stored in the ``last_student_id`` note and committed atomically with the
    applications, so IDs have no gaps or duplicates regardless of when the stream stops.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    counter_key = identity_note_key(STUDENTS)
    if counter_key not in outputs.notes:
        outputs.notes[counter_key] = last_identity(inputs, STUDENTS)

    def assign_student_ids(batch_df: DataFrame) -> None:
        applications = deduplicate_across_batches(
            batch_df, "application_id", "received_at", outputs, NUMBERED_APPLICATIONS
        )
        last_id = outputs.notes[counter_key]
        outputs.append(
            NUMBERED_APPLICATIONS,
            with_identity(applications, STUDENTS, APPLICATIONS.key, last_id, outputs),
        )

    run_stream(
        NUMBERED_APPLICATIONS,
        inputs.stream(APPLICATIONS, pace.batch_bytes),
        outputs,
        assign_student_ids,
        pace,
    )
    return outputs.read(NUMBERED_APPLICATIONS).select("application_id", "student_id")
