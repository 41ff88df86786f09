"""Guarded, savepoint and staged updates to course credits.

Credits are widened to ``int`` during processing, so out-of-range values fail the check constraint
instead of overflowing. Null credits stay null and pass validation. Every job records its update
outcomes in the ``credit_updates`` metadata entry.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import increase_by_percent
from rollbook.functions.text import contains_text
from rollbook.operators.constraints import value_rules
from rollbook.operators.loading import conform_to_schema
from rollbook.operators.updates import (
    UpdateOutcome,
    UpdateStatus,
    Update,
    try_update,
    apply_staged_updates,
)
from rollbook.registry.tables import COURSES
from rollbook.sources.inputs import Inputs
from rollbook.sources.outputs import Outputs


def guarded_credit_raise(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    word: str = "Data",
    percent: str = "3",
    max_rows: int = 10,
) -> DataFrame:
    """Increase credits by ``percent``, rounded up, for courses whose name contains ``word``.

    The update is rejected if it violates the credits constraint or matches more than ``max_rows``
    courses. ``courses`` is published only if the update is committed.
    """
    courses_df = _read_courses(spark, input_dir)
    proposed_credits = increase_by_percent(F.col("credits_before"), percent)
    update = Update(
        "raise credits",
        contains_text("course_name", word),
        {"credits": proposed_credits},
    )
    result_df, outcome = try_update(
        courses_df, update, value_rules(COURSES, ["credits"]), max_rows
    )
    _publish_credit_updates(
        Outputs(spark, output_dir), result_df if outcome.committed else None, [outcome]
    )
    return result_df.select(
        "course_id",
        update.matches.alias("matched"),
        F.when(update.where, proposed_credits).alias("proposed_credits"),
        "credits",
        F.lit(outcome.status.value).alias("outcome"),
    )


def savepoint_credit_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    kept_up_to_id: int = 3,
    undone_up_to_id: int = 6,
) -> DataFrame:
    """Add one credit to two sets of courses, then roll back to the savepoint between the updates.

    The published ``courses`` table includes only the first update. The result also shows the
    pending credits before the second update was rolled back.
    """
    courses_df = _read_courses(spark, input_dir)
    rules = value_rules(COURSES, ["credits"])
    course_id = F.col("course_id")
    first_update = _build_credit_increment(
        "before the savepoint", course_id <= kept_up_to_id
    )
    in_rollback_range = course_id.between(kept_up_to_id + 1, undone_up_to_id)
    second_update = _build_credit_increment("after the savepoint", in_rollback_range)

    savepoint_df, first_outcome = try_update(courses_df, first_update, rules)
    pending_df, second_outcome = try_update(
        savepoint_df.withColumn("saved", F.col("credits")), second_update, rules
    )
    if second_outcome.committed:
        second_outcome = replace(second_outcome, status=UpdateStatus.ROLLED_BACK)
    _publish_credit_updates(
        Outputs(spark, output_dir), savepoint_df, [first_outcome, second_outcome]
    )
    return pending_df.select(
        "course_id",
        "credits_before",
        F.col("credits").alias("credits_pending"),
        F.col("saved").alias("credits"),
    )


def staged_credit_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    credit_ranges: Sequence[Sequence[int]] = ((1, 3), (7, 10), (4, 6)),
) -> DataFrame:
    """Increment credits for each range in order, skipping updates that violate the constraint.

    Each update sees the results of earlier committed updates. ``courses`` is written once.
    """
    updates = [
        _build_credit_increment(
            f"credits {low} to {high}", F.col("credits").between(low, high)
        )
        for low, high in credit_ranges
    ]
    courses_df = _read_courses(spark, input_dir)
    result_df, outcomes = apply_staged_updates(
        courses_df, updates, value_rules(COURSES, ["credits"])
    )
    _publish_credit_updates(Outputs(spark, output_dir), result_df, outcomes)
    return result_df.select("course_id", "credits_before", "credits", "dropped_matches")


def _read_courses(spark: SparkSession, input_dir: str) -> DataFrame:
    credits_as_int = F.col("credits").cast("int")
    courses_df = Inputs(spark, input_dir).read(COURSES)
    return courses_df.withColumns(
        {"credits": credits_as_int, "credits_before": credits_as_int}
    )


def _build_credit_increment(name: str, condition: Column) -> Update:
    return Update(name, condition, {"credits": F.col("credits") + 1})


def _publish_credit_updates(
    outputs: Outputs, courses_df: DataFrame | None, outcomes: Sequence[UpdateOutcome]
) -> None:
    if courses_df is not None:
        outputs.write(COURSES.name, conform_to_schema(courses_df, COURSES))
    outputs.publish(credit_updates=[asdict(outcome) for outcome in outcomes])
