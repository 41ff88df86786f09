"""Row history (SCD Type 2): every version of a row with its validity period.

A *write* has the row's key, a ``write_id``, a ``changed_at`` timestamp, an ``is_delete`` flag and
any value columns. Writes to a key are applied by timestamp, then ID. A *timeline* is the writes
plus ``closed_at``, the timestamp of the key's next write, or null. Periods are half-open, as in
Kulkarni and Michels, "Temporal features in SQL:2011" (SIGMOD Record, 2012).
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.times import timestamp_literal, next_midnight
from rollbook.operators.joins import lookup, bloom_prefilter, union_all
from rollbook.operators.ordered import number_rows, with_previous_value
from rollbook.operators.ranking import get_last_per_key

OPEN_END = datetime(9999, 12, 31)
WRITE_ORDER = ("changed_at", "write_id")

# Write IDs reserved for repairs, far below any ID assigned by a source.
REPAIR_IDS = range(-(2**62), -(2**61))


def build_timeline(writes: DataFrame, key: str) -> DataFrame:
    """Set ``closed_at`` from each key's next write. Expects distinct writes; handles hot keys."""
    latest_first = [F.desc(column) for column in WRITE_ORDER]
    return with_previous_value(writes, [key], latest_first, "changed_at", "closed_at")


def with_period(timeline: DataFrame) -> DataFrame:
    """Add the ``valid_from`` and ``valid_to`` columns used to store versions."""
    valid_to = F.coalesce("closed_at", timestamp_literal(OPEN_END))
    return timeline.withColumns(
        {"valid_from": F.col("changed_at"), "valid_to": valid_to}
    )


def current_versions(
    writes: DataFrame, key: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the current version of each non-deleted key, optionally at the time ``as_of``.

    Only each key's latest write matters, so this uses one aggregation and builds no timeline.
    """
    if as_of is not None:
        writes = writes.filter(F.col("changed_at") <= timestamp_literal(as_of))
    latest = get_last_per_key(writes, [key], WRITE_ORDER).filter(~F.col("is_delete"))
    return latest.withColumn("closed_at", F.lit(None).cast("timestamp_ntz"))


def versions_as_of(timeline: DataFrame, as_of: datetime) -> DataFrame:
    """Filter the timeline to the versions valid at ``as_of``, without a shuffle."""
    is_open = F.isnull("closed_at") | (F.col("closed_at") > timestamp_literal(as_of))
    return timeline.filter(
        ~F.col("is_delete")
        & (F.col("changed_at") <= timestamp_literal(as_of))
        & is_open
    )


def merge_writes(timeline: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the timeline rows to upsert for ``incoming`` writes, which may be late or duplicated.

    Each row has an ``effect`` (new, closed or shortened). For existing rows, ``replaces`` holds the
    stored ``changed_at`` and ``closed_at``. A stored write that is redelivered with a different
    timestamp takes that timestamp and counts as new.

    A write cannot affect periods that ended before it, so each affected key is only rebuilt from
    its earliest incoming write onward.
    """
    earliest = incoming.groupBy(key).agg(F.min("changed_at").alias("_since"))
    matched = lookup(
        bloom_prefilter(timeline, incoming.select(key)), earliest, key, "inner"
    )
    ends_at = F.when(F.col("is_delete"), F.col("changed_at")).otherwise(
        F.col("closed_at")
    )
    affected = matched.filter(F.coalesce(ends_at >= F.col("_since"), F.lit(True)))

    stored_period = F.struct("changed_at", "closed_at").alias("replaces")
    candidates = union_all(
        [affected.select(*incoming.columns, stored_period), incoming]
    )
    payload = F.struct(*incoming.drop(key, "write_id").columns)
    writes = candidates.groupBy(key, "write_id").agg(
        F.max_by(payload, F.isnull("replaces")).alias("_write"),
        F.max("replaces").alias("replaces"),
    )
    rebuilt = build_timeline(
        writes.select(key, "write_id", "_write.*", "replaces"), key
    )
    effect = (
        F.when(~F.equal_null("changed_at", "replaces.changed_at"), "new")
        .when(
            F.col("is_delete") | F.equal_null("closed_at", "replaces.closed_at"), None
        )
        .when(F.isnull("replaces.closed_at"), "closed")
        .otherwise("shortened")
    )
    return rebuilt.withColumn("effect", effect).filter(F.isnotnull("effect"))


def build_repairs(
    writes: DataFrame,
    key: str,
    value_cols: Sequence[str],
    restore_to: datetime,
    now: datetime,
) -> DataFrame:
    """Build the compensating writes that restore each key to its state at ``restore_to``.

    ``repair`` holds the operation: insert, update or delete. Each write gets the next unused ID in
    ``REPAIR_IDS`` and is timestamped ``now``, or just after the key's last write if that is later.
    """
    state = F.when(~F.col("is_delete"), F.struct(*value_cols)).alias("state")
    write = F.struct(*WRITE_ORDER, state)
    states = writes.groupBy(key).agg(
        F.max(write).alias("last"),
        F.max(F.when(F.col("changed_at") <= timestamp_literal(restore_to), write))[
            "state"
        ].alias("target"),
    )
    is_delete = F.isnull("target")
    operation = (
        F.when(is_delete, "delete")
        .when(F.isnull("last.state"), "insert")
        .otherwise("update")
    )
    after_last_write = F.col("last.changed_at") + F.expr("INTERVAL 1 MICROSECOND")
    repairs = states.filter(~F.equal_null("last.state", "target")).select(
        key,
        F.greatest(timestamp_literal(now), after_last_write).alias("changed_at"),
        is_delete.alias("is_delete"),
        "target.*",
        operation.alias("repair"),
    )
    last_id = (
        writes.filter(F.col("write_id") < REPAIR_IDS.stop)
        .agg(F.max("write_id"))
        .first()[0]
    )
    first_id = REPAIR_IDS.start if last_id is None else last_id + 1
    return number_rows(repairs, [key], "write_id", first_id).rows


def apply_repairs(timeline: DataFrame, repairs: DataFrame, key: str) -> DataFrame:
    """Append ``repairs`` and close the open versions they supersede, preserving all history."""
    joined = lookup(
        timeline, repairs.select(key, F.col("changed_at").alias("_repaired")), key
    )
    closed = joined.withColumn("closed_at", F.coalesce("closed_at", "_repaired"))
    return union_all([closed.drop("_repaired"), repairs.drop("repair")])


def count_active_per_day(
    timeline: DataFrame, group_col: str, first_day: date, last_day: date
) -> DataFrame:
    """Count the versions active (``live``) at the start of each ``day``, per ``group_col``.

    To avoid exploding each version into one row per day, it emits +1 on its first day and -1 after
    its last. The counts are then a running sum over at most one row per group and day.
    """
    end_exclusive = F.lit(last_day + timedelta(days=1))
    intervals = timeline.filter(~F.col("is_delete")).select(
        group_col,
        F.greatest(next_midnight(F.col("changed_at")), F.lit(first_day)).alias("since"),
        F.least(next_midnight(F.col("closed_at")), end_exclusive).alias("until"),
    )
    deltas = (
        intervals.filter(F.col("since") < F.col("until"))
        .select(
            group_col,
            F.inline(F.array(_day_delta("since", 1), _day_delta("until", -1))),
        )
        .groupBy(group_col, "day")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(group_col).orderBy("day")
    running_totals = deltas.withColumns(
        {"live": F.sum("step").over(window), "until": F.lead("day").over(window)}
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.datediff("until", "day") - 1))
    return (
        running_totals.filter(F.col("live") > 0)
        .withColumn("offset", day_offsets)
        .select(F.date_add("day", "offset").alias("day"), group_col, "live")
    )


def _day_delta(day_col: str, delta: int) -> Column:
    return F.struct(F.col(day_col).alias("day"), F.lit(delta).alias("step"))
