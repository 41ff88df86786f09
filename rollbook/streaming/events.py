"""Streaming jobs for the JSON event change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.history import with_period
from rollbook.operators.joins import union_all
from rollbook.operators.loading import quarantine_table_name
from rollbook.registry.events import (
    KIND,
    SOURCE,
    is_upsert,
    effective_writes,
    write_documents,
)
from rollbook.registry.tables import APP_EVENT_WRITES
from rollbook.registry.versions import HISTORY, merge_versions, read_timeline
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.streaming.copies import deduplicate_across_batches
from rollbook.streaming.runner import AVAILABLE_NOW, Pace, run_stream

DOCUMENTS = "live_event_documents"


def stream_validated_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Validate each payload, extract its kind and source, and return all results so far.

    Each insert or update is written once to ``live_event_documents`` or its quarantine table.
    """
    outputs = Outputs(spark, output_dir)
    feed = Inputs(spark, input_dir).stream(APP_EVENT_WRITES, pace.batch_bytes)

    def validate_and_route(batch_df: DataFrame) -> None:
        writes = deduplicate_across_batches(
            batch_df, "write_id", "received_at", outputs, DOCUMENTS
        )
        write_documents(outputs, DOCUMENTS, writes, append=True)

    run_stream(DOCUMENTS, feed.filter(is_upsert()), outputs, validate_and_route, pace)
    validated_df = union_all(
        map(outputs.read, (DOCUMENTS, quarantine_table_name(DOCUMENTS)))
    )
    return validated_df.select(
        "write_id", F.isnull("reason").alias("accepted"), KIND, SOURCE
    )


def stream_event_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally maintain the event version tables and return all versions.

    Each micro-batch uses the same merge that the batch job uses for late writes, so the two jobs
    can alternate on the same output directory.
    """
    outputs = Outputs(spark, output_dir)
    writes = effective_writes(
        Inputs(spark, input_dir).stream(APP_EVENT_WRITES, pace.batch_bytes)
    )
    run_stream(
        HISTORY,
        writes,
        outputs,
        lambda batch_df: merge_versions(outputs, batch_df),
        pace,
    )
    versions = read_timeline(outputs).filter(~F.col("is_delete"))
    return with_period(versions).select(
        "write_id", "event_id", "valid_from", "closed_at"
    )
