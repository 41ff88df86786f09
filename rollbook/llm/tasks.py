"""Helpers for running vectorized Arrow code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollbook.sources.files import SharedPath
from rollbook.sources.scratch import new_scratch_path

SLICE_BYTES = 4 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def apply_arrow_udf(
    func: Callable[..., pa.Array | Sequence],
    result_type: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF that returns one value per row.

    Only the given columns leave the JVM. Each batch is split by :func:`iter_batch_slices` before
    it is passed to ``func``.
    """
    distribute_library(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*chunk), arrow_type)
            for chunk in iter_batch_slices(arrays, slice_bytes)
        ]
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in filters on its result.
    return F.arrow_udf(apply, data_type).asNondeterministic()(*columns)


def iter_batch_slices(
    arrays: Sequence[pa.Array], slice_bytes: int
) -> Iterator[Sequence[pa.Array]]:
    """Halve a batch until each slice fits in ``slice_bytes`` or has one row, to bound memory use."""
    midpoint = len(arrays[0]) // 2
    if midpoint and sum(array.nbytes for array in arrays) > slice_bytes:
        yield from iter_batch_slices(
            [array[:midpoint] for array in arrays], slice_bytes
        )
        yield from iter_batch_slices(
            [array[midpoint:] for array in arrays], slice_bytes
        )
    else:
        yield arrays


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors once per context, unless it was deployed as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = SharedPath(spark, f"{new_scratch_path(spark, 'library')}.zip")
    archive_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri())
    _contexts_with_library.add(spark.sparkContext)
