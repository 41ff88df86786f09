"""Streaming job for the security log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import normalize_text
from rollbook.functions.times import hour_start, month_start
from rollbook.operators.counts import StoredCount
from rollbook.registry.security import audited_records
from rollbook.registry.tables import SECURITY_LOG
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs, get_partition_values
from rollbook.streaming.copies import deduplicate_across_batches
from rollbook.streaming.runner import AVAILABLE_NOW, Pace, run_stream

AUDIT_TRAIL = "live_audit_trail"
HOURLY_COUNTS = StoredCount(
    "live_audit_counts", ("month", "hour_start", "audit_group", "actor_name"), "records"
)


def stream_audit_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append deduplicated audit records to ``live_audit_trail`` and update hourly counts per actor.

    Counts are stored in ``live_audit_counts``; a batch rewrites only the affected month partitions.
    """
    outputs = Outputs(spark, output_dir)
    log_stream = Inputs(spark, input_dir).stream(SECURITY_LOG, pace.batch_bytes)
    group_columns = {
        "month": month_start("logged_at"),
        "hour_start": hour_start("logged_at"),
        "actor_name": normalize_text("actor_name"),
    }

    def update_audit_tables(batch_df: DataFrame) -> None:
        records = deduplicate_across_batches(
            batch_df, "log_id", "logged_at", outputs, AUDIT_TRAIL
        )
        outputs.append(AUDIT_TRAIL, records, partition_by="log_day")
        deltas = records.withColumns({**group_columns, "delta": F.lit(1)})
        months = get_partition_values(deltas, "month")
        outputs.create(
            HOURLY_COUNTS.name, HOURLY_COUNTS.count(deltas).schema, if_absent=True
        )
        stored_counts = outputs.read(HOURLY_COUNTS.name).filter(
            F.col("month").isin(months)
        )
        outputs.append(
            HOURLY_COUNTS.name,
            HOURLY_COUNTS.adjust(stored_counts, deltas),
            "month",
            replacing=months,
        )

    run_stream(
        AUDIT_TRAIL, audited_records(log_stream), outputs, update_audit_tables, pace
    )
    return outputs.read(HOURLY_COUNTS.name).drop("month")
