"""The three tables that store the version history (SCD Type 2) of application events.

``app_events`` holds the current versions and ``app_events_history`` the closed ones.
``app_event_deletes`` holds tombstones, since a delete may close a late-arriving write.
``app_event_files`` tracks the feed files already merged into these tables.

From the first merge on, current versions are partitioned by a hash of the event id, and closed
versions by their end date. Closing a version then only appends to the history table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.history import merge_writes, with_period
from rollbook.operators.joins import union_all, exclude_keys
from rollbook.registry.events import effective_writes
from rollbook.registry.tables import APP_EVENT_WRITES, APP_EVENTS
from rollbook.session import run_concurrently, run_steps_concurrently
from rollbook.sources.backlog import Backlog
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import (
    Outputs,
    Release,
    empty_dataframe,
    get_partition_values,
)
from rollbook.sources.scratch import materialize

CURRENT = APP_EVENTS.name
HISTORY = "app_events_history"
DELETES = "app_event_deletes"
MERGED_FILES = "app_event_files"
VERSION_KEY = ["event_id", "write_id", "valid_from"]
VERSION_TABLES = {
    CURRENT: APP_EVENTS.columns,
    HISTORY: APP_EVENTS.columns,
    DELETES: VERSION_KEY,
}

_PARTITION_COLUMNS = {CURRENT: "bucket", HISTORY: "end_day"}
# Key of the note holding the bucket count, set from the shuffle partition count at the first merge.
_BUCKETS = "event_buckets"
_MAX_BUCKETS = 4096


def write_timeline(outputs: Outputs, timeline: DataFrame) -> DataFrame:
    """Overwrite the three version tables with ``timeline`` and return the stored timeline.

    Payloads are written directly to their target tables. Deletes are written in a second pass that
    does not read the payload column.
    """
    routed_df = with_period(timeline).withColumn("table", _target_table_name())
    versions = routed_df.filter("not is_delete").select(*APP_EVENTS.columns, "table")
    run_steps_concurrently(
        outputs.spark,
        partial(outputs.write_alike, versions, [CURRENT, HISTORY]),
        partial(
            outputs.write, DELETES, routed_df.filter("is_delete").select(*VERSION_KEY)
        ),
    )
    return with_period(read_timeline(outputs))


def read_timeline(release: Release) -> DataFrame:
    """Read the three version tables as a single timeline."""
    return _build_timeline({name: release.read(name) for name in VERSION_TABLES})


def unmerged_files(inputs: Inputs, release: Release) -> Backlog:
    """Return the feed files whose writes may be missing from the release's version tables."""
    return Backlog(inputs, APP_EVENT_WRITES, release, MERGED_FILES)


def reset_version_backlog(inputs: Inputs, outputs: Outputs) -> Backlog:
    """Reset file tracking and return all feed files, for a full rebuild of the version tables."""
    outputs.withdraw(MERGED_FILES)
    return unmerged_files(inputs, outputs)


def has_complete_timeline(inputs: Inputs) -> bool:
    """Return whether the folder has version tables and no unmerged feed files."""
    if HISTORY not in inputs.release:
        return False
    return not (
        inputs.export(APP_EVENT_WRITES).exists()
        and unmerged_files(inputs, inputs.release)
    )


def read_event_writes(inputs: Inputs) -> DataFrame:
    """Read the valid writes from a folder's version tables and its unmerged feed files.

    If a write appears in both, the feed record takes precedence.
    """
    if HISTORY not in inputs.release:
        return effective_writes(inputs.read(APP_EVENT_WRITES))
    stored_df = read_timeline(inputs.release).drop("closed_at")
    if has_complete_timeline(inputs):
        return stored_df
    new_writes = materialize(
        effective_writes(unmerged_files(inputs, inputs.release).read())
    )
    return new_writes.unionByName(
        exclude_keys(stored_df, new_writes.select("write_id").distinct())
    )


def merge_versions(outputs: Outputs, writes: DataFrame) -> DataFrame:
    """Idempotently merge valid, materialized writes into the version tables.

    Reads only the affected events' buckets and the dates from the earliest write onward. Rewrites
    only the partitions that lose a row. Returns the changed versions with their ``effect``.
    """
    _partition_version_tables(outputs)
    min_date = writes.agg(F.min(F.to_date("changed_at"))).first()[0]
    buckets = get_partition_values(
        _with_partition_column(writes, CURRENT, outputs), "bucket"
    )
    tables = {
        CURRENT: outputs.read(CURRENT).filter(F.col("bucket").isin(buckets)),
        HISTORY: outputs.read(HISTORY).filter(F.col("end_day") >= min_date),
        DELETES: outputs.read(DELETES).filter(F.to_date("valid_from") >= min_date),
    }
    changes = materialize(merge_writes(_build_timeline(tables), writes, "event_id"))
    run_concurrently(
        outputs.spark,
        lambda name: _upsert_versions(outputs, name, changes),
        VERSION_TABLES,
    )
    return changes


def _target_table_name() -> Column:
    version_table = F.when(F.isnull("closed_at"), CURRENT).otherwise(HISTORY)
    return F.when(F.col("is_delete"), DELETES).otherwise(version_table)


def _build_timeline(tables: dict[str, DataFrame]) -> DataFrame:
    current, history, deletes = (
        tables[name].select(*cols) for name, cols in VERSION_TABLES.items()
    )
    versions = union_all([current.drop("valid_to"), history]).withColumn(
        "is_delete", F.lit(False)
    )
    timeline = union_all([versions, deletes.withColumn("is_delete", F.lit(True))])
    return timeline.withColumnsRenamed(
        {"valid_from": "changed_at", "valid_to": "closed_at"}
    )


def _partition_version_tables(outputs: Outputs) -> None:
    """Create missing version tables, and partition those that a full build left unpartitioned."""
    shuffle_partitions = int(outputs.spark.conf.get("spark.sql.shuffle.partitions"))
    outputs.notes.setdefault(_BUCKETS, min(shuffle_partitions, _MAX_BUCKETS))
    empty_df = empty_dataframe(
        outputs.spark, StructType.fromDDL(APP_EVENTS.supplied_schema)
    )
    for name, columns in VERSION_TABLES.items():
        schema = _with_partition_column(empty_df.select(*columns), name, outputs).schema
        outputs.create(name, schema, if_absent=True)
    for name, column in _PARTITION_COLUMNS.items():
        if column not in outputs.read(name).columns:
            outputs.write(
                name, _with_partition_column(outputs.read(name), name, outputs), column
            )


def _with_partition_column(
    versions: DataFrame, name: str, release: Release
) -> DataFrame:
    bucket = F.pmod(F.hash("event_id"), F.lit(release.notes[_BUCKETS]))
    expr = {CURRENT: bucket, HISTORY: F.to_date("valid_to")}.get(name)
    return (
        versions
        if expr is None
        else versions.withColumn(_PARTITION_COLUMNS[name], expr)
    )


def _upsert_versions(outputs: Outputs, name: str, changes: DataFrame) -> None:
    """Insert the changed versions that belong in table ``name`` and remove its superseded rows."""

    def select_table_rows(timeline: DataFrame) -> DataFrame:
        df = (
            with_period(timeline)
            .filter(_target_table_name() == name)
            .select(*VERSION_TABLES[name])
        )
        return _with_partition_column(df, name, outputs)

    output_df = select_table_rows(changes)
    partition_col = _PARTITION_COLUMNS.get(name)
    superseded_df = select_table_rows(
        changes.drop("changed_at", "closed_at").select("*", "replaces.*")
    )
    if partitions := (
        get_partition_values(superseded_df, partition_col) if partition_col else []
    ):
        stored_df = outputs.read(name).filter(F.col(partition_col).isin(partitions))
        output_df = output_df.unionByName(
            exclude_keys(stored_df, superseded_df.select(*VERSION_KEY))
        )
    if partitions or not output_df.isEmpty():
        outputs.append(name, output_df, partition_col, replacing=partitions)
