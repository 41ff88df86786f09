"""Named, reusable row-level filters that can be attached to tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.inputs import RowPolicy


@dataclass(frozen=True)
class AccessPredicate:
    """A named SQL function that determines whether a row is visible.

    Spark inlines the function, so the filter is pushed down to the Parquet scan. A policy only
    filters what a job reads; it does not prevent direct access to the files.
    """

    name: str
    parameters: str
    condition: str

    def register(self, spark: SparkSession) -> None:
        """Register the predicate as a temporary SQL function in this session."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters}) "
            f"RETURNS BOOLEAN RETURN {self.condition}"
        )

    def on(self, *columns: str) -> RowPolicy:
        """Return a policy that keeps rows where the predicate is true for ``columns``."""

        def filter_visible_rows(df: DataFrame) -> DataFrame:
            self.register(df.sparkSession)
            return df.filter(F.call_function(self.name, *columns))

        return filter_visible_rows


FLAG_IS_SET = AccessPredicate("flag_is_set", "flag BOOLEAN", "flag = true")
