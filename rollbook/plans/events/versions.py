"""Event version history, point-in-time queries and restores.

See :mod:`rollbook.registry.versions` for the tables that these jobs publish.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import timestamp_literal, format_timestamp
from rollbook.operators.history import (
    REPAIR_IDS,
    WRITE_ORDER,
    apply_repairs,
    build_timeline,
    current_versions,
    build_repairs,
    versions_as_of,
    with_period,
)
from rollbook.operators.loading import quarantine_table_name
from rollbook.operators.ranking import get_first_per_key
from rollbook.registry.events import (
    normalize_writes,
    effective_writes,
    rejection_reason,
)
from rollbook.registry.tables import APP_EVENT_WRITES, APP_EVENTS
from rollbook.registry.versions import (
    HISTORY,
    read_event_writes,
    has_complete_timeline,
    merge_versions,
    read_timeline,
    reset_version_backlog,
    unmerged_files,
    write_timeline,
)
from rollbook.session import run_steps_concurrently
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs
from rollbook.sources.scratch import materialize

MERGE_EFFECTS = "app_event_merge_effects"


def enable_event_versioning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Initialize history with each event's first insert as an open version valid from ``now``.

    Raises:
        FileExistsError: The output directory has closed versions, which this would discard.
    """
    outputs = Outputs(spark, output_dir)
    if HISTORY in outputs and not outputs.read(HISTORY).isEmpty():
        raise FileExistsError(f"{outputs.folder} already keeps a history of its events")
    feed = reset_version_backlog(Inputs(spark, input_dir), outputs).read()
    inserts = effective_writes(feed.filter(F.col("change_kind") == "insert"))
    open_period = {
        "changed_at": timestamp_literal(now),
        "closed_at": F.lit(None).cast("timestamp_ntz"),
    }
    first_versions = get_first_per_key(inserts, ["event_id"], WRITE_ORDER).withColumns(
        open_period
    )
    written = write_timeline(
        outputs, first_versions.withColumn("is_delete", F.lit(False))
    )
    outputs.publish()
    return _with_period_as_text(written).select(
        "event_id", "payload", "valid_from", "valid_to"
    )


def version_app_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all event versions, each valid until the event's next effective write (SCD Type 2).

    Writes with an unknown kind or an invalid payload go to ``app_event_writes_quarantine``. Repairs
    from earlier restores are not in the feed, so they are carried over from the existing history.
    """
    outputs = Outputs(spark, output_dir)
    backlog = reset_version_backlog(Inputs(spark, input_dir), outputs)
    validated = materialize(
        backlog.read().distinct().withColumn("reason", rejection_reason())
    )
    rejected = validated.filter(F.isnotnull("reason"))
    writes = normalize_writes(validated.filter(F.isnull("reason")))
    if HISTORY in outputs:
        repairs = read_timeline(outputs).filter(F.col("write_id") < REPAIR_IDS.stop)
        writes = writes.unionByName(repairs.drop("closed_at"))
    written, *_ = run_steps_concurrently(
        spark,
        lambda: write_timeline(outputs, build_timeline(writes, "event_id")),
        partial(outputs.write, quarantine_table_name(APP_EVENT_WRITES.name), rejected),
        partial(backlog.mark_taken, outputs),
    )
    outputs.publish()
    is_current = F.isnull("closed_at").alias("is_current")
    return _with_period_as_text(written.filter(~F.col("is_delete"))).select(
        "write_id", "event_id", "payload", "valid_from", "valid_to", is_current
    )


def scan_current_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store current events with their validity periods, and return them without those columns.

    If the output directory has a history table, superseded versions are moved to it.
    """
    outputs = Outputs(spark, output_dir)
    writes = read_event_writes(Inputs(spark, input_dir))
    if HISTORY in outputs:
        merge_versions(outputs, materialize(writes))
    else:
        current = with_period(current_versions(writes, "event_id"))
        outputs.write(APP_EVENTS.name, current.select(*APP_EVENTS.columns))
    outputs.publish()
    return Inputs(spark, str(outputs.folder)).read(APP_EVENTS)


def events_as_of(
    spark: SparkSession, input_dir: str, *, at: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Return a snapshot of the events as of ``at``, regardless of when their writes arrived.

    If the version tables cover the whole feed, filtering on validity periods is enough. Otherwise
    this selects each event's latest write up to ``at``.
    """
    inputs = Inputs(spark, input_dir)
    if has_complete_timeline(inputs):
        snapshot = versions_as_of(read_timeline(inputs.release), at)
    else:
        snapshot = current_versions(read_event_writes(inputs), "event_id", at)
    return snapshot.select(
        "event_id", "payload", F.col("changed_at").alias("valid_from")
    )


def restore_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    to: datetime = datetime(2025, 10, 1),
    now: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Restore events to their state at ``to``; return the inserts, updates and deletes applied.

    These repairs become new versions dated ``now``, so the reverted versions stay in the history.
    The repairs are also published as ``app_event_repairs``.
    """
    outputs = Outputs(spark, output_dir)
    writes = materialize(read_event_writes(Inputs(spark, input_dir)).distinct())
    timeline = build_timeline(writes, "event_id")
    outputs.write(
        "app_event_repairs", build_repairs(writes, "event_id", ["payload"], to, now)
    )
    repairs = outputs.read("app_event_repairs")
    write_timeline(outputs, apply_repairs(timeline, repairs, "event_id"))
    outputs.publish()
    return repairs.select("event_id", "repair", "payload")


def merge_late_event_writes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stored_until: datetime = datetime(2025, 10, 1),
) -> DataFrame:
    """Incrementally merge unprocessed feed files into the version tables.

    Missing version tables are first initialized from the writes received before ``stored_until``.
    A late-arriving write that falls inside a closed period shortens it. Returns each version with
    the effect that the latest merge had on it. Nothing is written if there are no new files.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    backlog = unmerged_files(inputs, outputs)
    new_writes = backlog.read()
    if HISTORY not in outputs:
        is_before_cutoff = F.col("received_at") < timestamp_literal(stored_until)
        initial_writes = effective_writes(
            new_writes.filter(is_before_cutoff)
        ).distinct()
        write_timeline(outputs, build_timeline(initial_writes, "event_id"))
        outputs.publish()
        new_writes = new_writes.filter(~is_before_cutoff)
    if backlog or MERGE_EFFECTS not in outputs:
        changed_versions = merge_versions(
            outputs, materialize(effective_writes(new_writes))
        )
        outputs.write(MERGE_EFFECTS, changed_versions.select("write_id", "effect"))
        backlog.mark_taken(outputs)
        outputs.publish()
    versions = read_timeline(outputs).filter(~F.col("is_delete"))
    merged = versions.join(outputs.read(MERGE_EFFECTS), "write_id", "left")
    return merged.select("write_id", "event_id", "closed_at", "effect").fillna(
        "unchanged"
    )


def _with_period_as_text(versions: DataFrame) -> DataFrame:
    period_columns = ("valid_from", "valid_to")
    return versions.withColumns(
        {name: format_timestamp(F.col(name)) for name in period_columns}
    )
