"""Shared helpers for corpus operators: building document keys and joining results to documents.

All operators follow three rules. Null text is treated as empty. Rows with the same id and text
(null-safe) are one document and get the same result. An input column is only overwritten by a
documented output column of the same name; temporary columns never collide with input columns.
"""

from collections.abc import Callable, Mapping
from contextvars import copy_context
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.sources.scratch import materialize, scratch_scope

# Delete shuffle files once their table is written instead of waiting for garbage collection. Keep
# Arrow batches of long texts small, since they are held off-heap and copied again in Python.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that distinguishes texts sharing an id and sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("version"),
    )


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it repeatedly."""
    return F.transform(F.array(value), func)[0]


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for n in count() if (name := f"_working_{n}") not in existing_names
    )


def with_derived_columns(
    rows: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add or replace the columns that ``derive`` computes from an expensive ``value``."""
    temp_col = unused_column_name(rows)
    return (
        rows.withColumn(temp_col, value)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to the documents and add or replace the columns from ``derive``.

    ``results`` must have at most one row per ``document`` key. ``derive`` receives that row as a
    struct, or null if there is no match.
    """
    temp_col = unused_column_name(docs)
    result_structs = results.select(F.struct("*").alias(temp_col))
    joined = docs.join(result_structs, key == F.col(temp_col)["document"], "left")
    return joined.withColumns(dict(derive(F.col(temp_col)))).drop(temp_col)


def exclude_documents(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Drop rows whose key appears in the ``document`` column of ``excluded``."""
    temp_col = unused_column_name(docs)
    excluded_keys = store(excluded.select(F.col("document").alias(temp_col)))
    return docs.join(excluded_keys, key == F.col(temp_col), "left_anti")


def remove_at_positions(array: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based positions."""

    def remove_elements(elements: Column) -> Column:
        remaining = F.array_except(
            F.transform(elements, lambda _, position: position), positions
        )
        return F.transform(remaining, lambda position: elements[position])

    return bound(array, remove_elements)


def store(rows: DataFrame) -> DataFrame:
    """Materialize a scratch table in shared storage to save executor disk and memory."""
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    for setting in _MATERIALIZE_CONF.items():
        conf.set(*setting)
    try:
        return materialize(rows)
    finally:
        for setting in original_conf.items():
            conf.set(*setting)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize ``build()`` with :func:`store` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(store, build())


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``max_examples`` documents, returning ``id``, ``text`` and boolean ``label``.

    The ids with the lowest hashes are selected, so the sample doesn't depend on partitioning. Null
    and conflicting labels are excluded. If an id has several texts, the one sorting first is used.
    """
    non_null = labels.select(
        F.col(id_column).alias("id"), label.alias("label")
    ).dropna()
    hash_fraction = F.shiftrightunsigned(F.xxhash64("id"), 1) / 2.0**63
    candidates = non_null.filter(hash_fraction * non_null.count() <= 4 * max_examples)
    by_id = candidates.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    sampled = (
        by_id.filter("label = most").orderBy(hash_fraction, "id").limit(max_examples)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    joined = texts.join(F.broadcast(sampled), "id")
    return joined.groupBy("id", "label").agg(F.min("text").alias("text"))
