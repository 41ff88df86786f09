"""Helpers for building test tables and comparing results."""

import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.registry import tables
from rollbook.registry.tables import INPUT_TABLES
from rollbook.spec import TableSpec
from rollbook.sql_definitions import sql_definition

_LANGUAGE = pa.struct({"language_name": pa.string(), "language_level": pa.string()})
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    tables.APPLICATIONS["languages"].type: pa.list_(_LANGUAGE),
}


def sample_tables_dir(scale: str) -> str:
    """Return the sample data folder for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def arrow_table(types: dict[str, str], rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in types.items()})
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    types = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(arrow_table(types, rows), schema)


def write_file(path: Path, spec: TableSpec, rows: Iterable[tuple | dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table({f.name: f.type for f in spec.fields if not f.computed}, rows), path
    )


def write_registry(folder: Path, **rows_by_table: Iterable[tuple | dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for spec in INPUT_TABLES:
        write_file(
            folder / f"{spec.name}.parquet", spec, rows_by_table.pop(spec.name, ())
        )
    assert not rows_by_table
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in order. Arrow avoids time zone conversion of naive timestamps."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_rows(df))


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert collect_multiset(df) == Counter(expected)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view for each input table and for ``valid_enrollments``."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        path = Path(folder) / f"{spec.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(spec.name)
    view_sql = Path(tables.__file__).with_name("valid_enrollments.sql").read_text()
    connection.sql(view_sql).create_view("valid_enrollments")
    return connection


def assert_matches_sql(job, df: DataFrame, folder: str) -> None:
    expected = connect_duckdb(folder).sql(sql_definition(job)).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert _to_multiset(actual) == _to_multiset(expected)


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes of a local-mode session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        store.lastStageAttempt(s).inputRecords()
        for s in stages
        if tracker.getStageInfo(s)
    )


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression on a ``text`` column built from ``texts``, preserving input order."""
    df = create_df(spark, "position int, text string", enumerate(texts))
    return [
        value for _, value in sorted(collect_rows(df.select("position", expression)))
    ]


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise Stopped
