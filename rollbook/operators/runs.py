"""Sessionize events into runs separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.times import epoch_seconds
from rollbook.operators.joins import lookup


def with_run_start(
    events_df: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Sessionize events by ``key`` and add ``run_start``, the start time of each event's run.

    A gap longer than ``gap_seconds`` ends a run. Events in the same ``gap_seconds`` time bucket
    always share a run, so they are pre-aggregated to the bucket's earliest and latest time. The
    window then has at most one row per bucket, so it is bounded by time range, not event count.
    """
    bucketed_df = events_df.withColumn(
        "_stretch", F.floor(epoch_seconds(F.col(time_col)) / gap_seconds)
    )
    bucket_bounds_df = bucketed_df.groupBy(key, "_stretch").agg(
        F.min(time_col).alias("earliest"), F.max(time_col).alias("latest")
    )
    bucket_window = Window.partitionBy(key).orderBy("_stretch")
    gap = F.col("earliest") - F.lag("latest").over(bucket_window)
    is_run_start = F.coalesce(
        gap > F.make_dt_interval(secs=F.lit(gap_seconds)), F.lit(True)
    )
    run_starts_df = bucket_bounds_df.withColumn(
        "opening", F.when(is_run_start, F.col("earliest"))
    ).select(key, "_stretch", F.max("opening").over(bucket_window).alias("run_start"))
    return lookup(bucketed_df, run_starts_df, [key, "_stretch"]).drop("_stretch")
