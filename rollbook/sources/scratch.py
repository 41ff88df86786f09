"""Intermediate tables stored in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.files import SharedPath

_scoped_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> SharedPath:
    """An unused path under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder, which lasts
    until the process ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_temp_dir().name
    return SharedPath(spark, root) / f"rollbook-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``spark`` if given.

    The table survives executor loss. Unlike a checkpoint, it is columnar and has accurate size
    statistics, so later steps can prune columns and Spark broadcasts it only if it is small.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    rows.write.parquet(str(path))
    return spark.read.schema(rows.schema).parquet(str(path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created inside the block."""
    tracked_paths: list[SharedPath] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            path.remove()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rollbook-", ignore_cleanup_errors=True)
