"""Incremental maintenance of materialized row counts.

Uses the counting algorithm of Gupta, Mumick and Subrahmanian, "Maintaining Views Incrementally"
(SIGMOD 1993): inserts increment a group's count, deletes decrement it, and empty groups are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import split_by_bloom_filter


@dataclass(frozen=True)
class StoredCount:
    """An aggregate table ``name`` that stores the row count per ``group`` in column ``total``.

    ``few_groups`` marks a grouping whose cardinality stays low regardless of the input size.
    """

    name: str
    group: tuple[str, ...]
    total: str = "total"
    few_groups: bool = False

    def count(self, df: DataFrame) -> DataFrame:
        """Compute the row count per group from scratch."""
        return df.groupBy(*self.group).agg(F.count("*").alias(self.total))

    def roll_up(self, source: "StoredCount", counts: DataFrame) -> DataFrame:
        """Sum the ``counts`` of a finer-grained aggregate, which is cheaper than a full recount."""
        return counts.groupBy(*self.group).agg(F.sum(source.total).alias(self.total))

    def adjust(
        self, stored: DataFrame, changes: DataFrame, keep_zeros: bool = False
    ) -> DataFrame:
        """Apply ``changes``, rows with a signed ``delta``, to the ``stored`` counts.

        Unaffected groups pass through without a shuffle. Splitting them off requires a second scan
        of both tables, so all groups are re-aggregated instead when :attr:`few_groups` is set.
        """
        deltas = changes.select(*self.group, F.col("delta").alias(self.total))
        if self.few_groups:
            totals = self.roll_up(self, stored.unionByName(deltas))
        else:
            affected, unaffected = split_by_bloom_filter(
                stored, changes.select(*self.group)
            )
            totals = unaffected.unionByName(
                self.roll_up(self, affected.unionByName(deltas))
            )
        return totals if keep_zeros else totals.filter(F.col(self.total) != 0)

    def drift(self, stored: DataFrame, actual: DataFrame) -> DataFrame:
        """Return groups where ``stored_total`` and ``actual_total`` differ; missing counts as 0."""
        stored_counts = stored.select(*self.group, self.total, F.lit(0).alias("found"))
        combined = stored_counts.union(actual.select(*self.group, F.lit(0), self.total))
        totals = F.sum(self.total).alias("stored_total"), F.sum("found").alias(
            "actual_total"
        )
        return (
            combined.groupBy(*self.group)
            .agg(*totals)
            .filter("stored_total <> actual_total")
        )
