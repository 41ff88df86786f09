"""Exactly-once processing of streaming micro-batches into an output directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.sources.outputs import Outputs, empty_dataframe
from rollbook.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Pace:
    """The batch size and trigger settings of a streaming query.

    Attributes:
        batch_bytes: The approximate input size per batch; a batch has at least one file.
        every: A processing-time interval, such as ``"1 minute"``, at which to poll until stopped.
            If unset, the query processes the files available at startup and then terminates.
    """

    batch_bytes: int = 16 * 2**30
    every: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    name: str,
    stream_df: DataFrame,
    outputs: Outputs,
    apply_batch: Callable[[DataFrame], object],
    trigger_config: Pace,
) -> None:
    """Call ``apply_batch`` on each batch, then publish what it wrote to ``outputs``.

    The batch ID is committed atomically with the tables. Spark replays the last batch if the query
    stopped before checkpointing it; the replay is skipped if that batch was already published.
    """
    spark = outputs.spark
    last_batch_key = f"{name}_batch"

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        published_id = outputs.notes.get(last_batch_key, -1)
        if batch_id not in (published_id, published_id + 1):
            raise RuntimeError(
                f"stream {name} is at batch {batch_id}, its tables at {published_id}"
            )
        if batch_id > published_id:
            with scratch_scope():
                apply_batch(materialize(batch_df, spark))
                outputs.publish(**{last_batch_key: batch_id})

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(apply_once)
        .option("checkpointLocation", str(outputs.folder / "_streams" / name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if last_batch_key not in outputs.notes:
        # A source with no files produces no batches, but readers still expect the tables to exist.
        apply_batch(empty_dataframe(spark, stream_df.schema))
        outputs.publish()
