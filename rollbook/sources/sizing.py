"""Scale a job's task count with its input size to bound per-task memory.

A narrow row such as an enrollment takes about six bytes in Parquet, but over a hundred in a task's
hash tables and sort buffers. Spark splits scans and coalesces shuffle partitions by compressed
size, and never exceeds the configured partition count. Without tuning, a task can hold gigabytes.
"""

import math
import re
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.inputs import Inputs
from rollbook.spec import TableSpec

# Target compressed bytes per task: about a million narrow rows.
TASK_BYTES = 8 << 20

# Shuffle blocks grow quadratically with task count. Higher counts must be set on the session.
MAX_TASKS = 10_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADAPTIVE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Per-task byte limits, as multiples of the target task size.
_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.files.openCostInBytes": 1 / 8,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1 / 8,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2,
}


def sized_by(*specs: TableSpec, growth: int = 1) -> Callable[[Callable], Callable]:
    """Run the job in a :func:`sized_session` for these tables. Its result uses that session."""

    def decorator(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def wrapper(spark: SparkSession, input_dir: str, *args, **kwargs) -> DataFrame:
            session = sized_session(Inputs(spark, input_dir), *specs, growth=growth)
            return job(session, input_dir, *args, **kwargs)

        return wrapper

    return decorator


def sized_session(inputs: Inputs, *specs: TableSpec, growth: int = 1) -> SparkSession:
    """Return a session tuned to scan and shuffle these tables in tasks of bounded size.

    ``growth`` is the number of rows in the job's largest shuffle per input row. If the data fits in
    one task, the session of ``inputs`` is returned as is. Otherwise it is cloned, so the caller's
    other queries are unaffected, and settings that already produce smaller tasks are preserved.
    """
    spark = inputs.spark
    shuffle_bytes = growth * inputs.size(*specs)
    if shuffle_bytes <= TASK_BYTES:
        return spark
    task_bytes = max(TASK_BYTES, math.ceil(shuffle_bytes / MAX_TASKS))
    session = _clone_session(spark)
    for key in (_SHUFFLE_PARTITIONS_KEY, _ADAPTIVE_PARTITIONS_KEY):
        if partitions := spark.conf.get(key):
            session.conf.set(
                key, max(int(partitions), math.ceil(shuffle_bytes / task_bytes))
            )
    for key, factor in _BYTE_LIMITS.items():
        session.conf.set(
            key, min(_parse_bytes(spark.conf.get(key)), int(factor * task_bytes))
        )
    return session


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _parse_bytes(size: str) -> int:
    """Convert a Spark size string, such as ``64MB``, to bytes."""
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
