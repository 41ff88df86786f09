"""Persisted aggregate counts of valid enrollments.

Each count table is published with a ``<name>_source`` note holding the fingerprint of the
enrollments it was computed from. Jobs use it to tell whether a stored count is reusable or stale.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.terms import TERMS
from rollbook.operators.counts import StoredCount
from rollbook.operators.joins import union_all
from rollbook.registry.enrollments import KEY, valid_enrollments
from rollbook.registry.tables import ENROLLMENTS
from rollbook.session import run_concurrently
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import (
    Outputs,
    Release,
    cluster_by_range,
    get_partition_values,
)
from rollbook.sources.scratch import materialize

PER_COURSE = StoredCount("per_course", ("course_id",))
PER_STUDENT_TERM = StoredCount(
    "per_student_term", ("student_id", "term"), "total_courses"
)
PER_TERM = StoredCount("per_term", ("term",), "total_enrollments", few_groups=True)
PER_CLASS = StoredCount("per_class", ("term", "course_id"))
# The headline counts that cannot be rolled up from one another.
BASE_COUNTS = (PER_COURSE, PER_STUDENT_TERM)
HEADLINE_COUNTS = (*BASE_COUNTS, PER_TERM)
ALL_COUNTS = (*HEADLINE_COUNTS, PER_CLASS)

# Partition the large count tables by term so that a change rewrites only the affected partitions.
_PARTITION_COLUMNS = {PER_STUDENT_TERM: "term", PER_CLASS: "term"}


def has_current_count(release: Release, count: StoredCount, source: str) -> bool:
    """Return whether the release has this count, computed from the ``source`` fingerprint."""
    return release.notes.get(f"{count.name}_source") == source


def get_current_counts(
    inputs: Inputs, counts: Collection[StoredCount]
) -> dict[StoredCount, DataFrame]:
    """Return the input's enrollment counts, reusing up-to-date tables and computing the rest."""
    stored = {
        count: inputs.release.read(count.name)
        for count in counts
        if count.name in inputs.release
        and has_current_count(inputs.release, count, inputs.fingerprint(ENROLLMENTS))
    }
    missing = [count for count in counts if count not in stored]
    return stored | compute_counts(inputs.read(ENROLLMENTS), missing)


def compute_counts(
    enrollments: DataFrame, counts: Collection[StoredCount]
) -> dict[StoredCount, DataFrame]:
    """Compute counts from raw enrollments, validating and deduplicating the rows only once."""
    if not counts:
        return {}
    valid_df = valid_enrollments(enrollments)
    shared_df = materialize(valid_df) if len(counts) > 1 else valid_df
    return {count: count.count(shared_df) for count in counts}


def write_counts(
    outputs: Outputs, counts: Mapping[StoredCount, DataFrame], source: str
) -> None:
    """Write counts, clustered by grouping key for fast lookups, and record their ``source``."""

    def write_count(count: StoredCount) -> None:
        cluster_columns = sorted(count.group, key=lambda column: column != "term")
        clustered_df = cluster_by_range(counts[count], *cluster_columns)
        outputs.write(
            count.name, clustered_df, _PARTITION_COLUMNS.get(count), arranged=True
        )

    run_concurrently(outputs.spark, write_count, counts)
    record_count_source(outputs, counts, source)


def write_headline_counts(
    outputs: Outputs, base_counts: Mapping[StoredCount, DataFrame], source: str
) -> None:
    """Write the :data:`BASE_COUNTS`, then roll up ``per_student_term`` into ``per_term``."""
    write_counts(outputs, base_counts, source)
    student_term_df = outputs.read(PER_STUDENT_TERM.name)
    write_counts(
        outputs, {PER_TERM: PER_TERM.roll_up(PER_STUDENT_TERM, student_term_df)}, source
    )


def ensure_counts(
    inputs: Inputs, outputs: Outputs, counts: Collection[StoredCount]
) -> None:
    """Write the input's enrollment counts that are missing or stale in the output folder."""
    source = inputs.fingerprint(ENROLLMENTS)
    missing = [
        count for count in counts if not has_current_count(outputs, count, source)
    ]
    write_counts(outputs, get_current_counts(inputs, missing), source)


def adjust_counts(
    outputs: Outputs, counts: Collection[StoredCount], net: DataFrame
) -> None:
    """Incrementally update stored counts by the ``delta`` of each row in ``net``.

    ``net`` is read several times. Only the affected term partitions are rewritten, and nothing is
    written if every delta is zero.
    """
    changes = net.filter(F.col("delta") != 0)
    terms = get_partition_values(changes, "term")

    def adjust_count(count: StoredCount) -> None:
        stored_df = outputs.read(count.name)
        if count in _PARTITION_COLUMNS:
            adjusted_df = count.adjust(
                stored_df.filter(F.col("term").isin(terms)), changes
            )
            outputs.append(
                count.name, adjusted_df, "term", replacing=terms, arranged=True
            )
        else:
            outputs.write(count.name, count.adjust(stored_df, changes))

    if terms:
        run_concurrently(outputs.spark, adjust_count, counts)


def frequent_ids(release: Release, column: str, min_share: float) -> DataFrame:
    """Estimate which course or student ids have at least ``min_share`` of all enrollments.

    Uses the headline counts, filtering out small groups so that Parquet statistics can skip most
    of the table. An id has at most one group per term, so the filter undercounts its share by less
    than a quarter of ``min_share``. A threshold of three quarters therefore has no false negatives.
    """
    (count,) = [count for count in BASE_COUNTS if column in count.group]
    total_enrollments = sum(
        row[PER_TERM.total] for row in release.read(PER_TERM.name).collect()
    )
    min_rows = min_share * total_enrollments
    large_groups = release.read(count.name).filter(
        F.col(count.total) >= int(min_rows / 4 / len(TERMS))
    )
    totals = large_groups.groupBy(column).agg(F.sum(count.total).alias("total"))
    return totals.filter(F.col("total") >= 0.75 * min_rows).select(column)


def union_headline_counts(release: Release) -> DataFrame:
    """Union the three headline counts, labeling each row with its ``count_name``."""
    combined_df = union_all(
        release.read(count.name)
        .withColumnRenamed(count.total, "total")
        .withColumn("count_name", F.lit(count.name))
        for count in HEADLINE_COUNTS
    )
    return combined_df.select("count_name", *KEY, "total")


def record_count_source(
    outputs: Outputs, counts: Collection[StoredCount], source: str
) -> None:
    """Record the fingerprint of the enrollments that the stored counts now reflect."""
    outputs.notes.update({f"{count.name}_source": source for count in counts})
