"""Deduplication of records redelivered by an at-least-once feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.times import month_start
from rollbook.operators.joins import bloom_prefilter
from rollbook.sources.outputs import Outputs, get_partition_values
from rollbook.sources.scratch import materialize


def deduplicate_across_batches(
    batch_df: DataFrame, key: str, time_column: str, outputs: Outputs, stream_name: str
) -> DataFrame:
    """Return the distinct records not seen in earlier batches, however late a duplicate arrives.

    Seen keys are stored in ``<stream_name>_ids`` and published with the stream's tables, so the
    streaming query is stateless. A duplicate has the same ``time_column`` value as its original,
    so only the month partitions present in the batch are read.
    """
    ids_table = f"{stream_name}_ids"
    month = month_start(time_column).alias("month")
    batch_ids = batch_df.select(key, month)
    outputs.create(ids_table, batch_ids.schema, if_absent=True)
    seen_ids = outputs.read(ids_table).filter(
        F.col("month").isin(get_partition_values(batch_ids, "month"))
    )
    candidate_ids = bloom_prefilter(seen_ids, batch_df.select(key))
    new_records = materialize(
        batch_df.distinct()
        .join(candidate_ids, key, "left_anti")
        .select(*batch_df.columns)
    )
    outputs.append(ids_table, new_records.select(key, month), partition_by="month")
    return new_records
