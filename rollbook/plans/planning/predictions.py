"""Predictive models trained on the enrollment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.terms import TERMS, parse_term, term_index
from rollbook.operators.regression import (
    fit_least_squares,
    weighted_sum,
    with_held_out_probability,
)
from rollbook.operators.suggestions import suggest_items
from rollbook.registry.counts import PER_STUDENT_TERM
from rollbook.registry.enrollments import valid_enrollments
from rollbook.registry.tables import ENROLLMENTS, STUDENTS
from rollbook.sources.inputs import Inputs
from rollbook.sources.scratch import materialize
from rollbook.sources.sizing import sized_by


@sized_by(ENROLLMENTS, STUDENTS)
def predict_inactive_students(
    spark: SparkSession, input_dir: str, *, folds: int = 10, full_load: int = 6
) -> DataFrame:
    """Estimate each student's out-of-fold probability of being inactive.

    Uses logistic regression on the student's last term, course load in that term, and number of
    terms. No student is scored by a model trained on their own row, so a score that disagrees with
    the ``active`` flag suggests the flag is wrong. The course load is capped at ``full_load``.
    """
    inputs = Inputs(spark, input_dir)
    course_loads = PER_STUDENT_TERM.count(valid_enrollments(inputs.read(ENROLLMENTS)))
    student_stats = course_loads.groupBy("student_id").agg(
        F.max(term_index("term")).alias("last_term"),
        F.max_by("total_courses", term_index("term")).alias("last_load"),
        F.count("*").alias("terms"),
    )
    labels = inputs.read(STUDENTS).select("student_id", "active")
    students = materialize(labels.join(student_stats, "student_id", "left"))
    latest_term_index = students.agg(F.max("last_term")).first()[0]

    terms_since_last = F.lit(latest_term_index) - F.col("last_term")
    last_load = F.least("last_load", F.lit(full_load))
    history_features = [
        terms_since_last,
        F.log1p(terms_since_last),
        F.log("terms"),
        last_load,
    ]
    never_enrolled = F.isnull("last_term")
    features = [
        F.lit(1),
        never_enrolled.cast("int"),
        *[F.when(never_enrolled, 0).otherwise(feature) for feature in history_features],
    ]
    scored = with_held_out_probability(
        students,
        features,
        ~F.col("active"),
        "student_id",
        "inactive_probability",
        folds,
    )
    return scored.select("student_id", "inactive_probability")


@sized_by(ENROLLMENTS)
def forecast_course_demand(
    spark: SparkSession, input_dir: str, *, term: str = "25S2", lookback_terms: int = 6
) -> DataFrame:
    """Forecast each course's enrollments in ``term`` from earlier terms, alongside the actuals.

    Fits a single linear model on log-transformed counts across all courses. Training examples
    predict the same semester of each earlier year from the preceding ``lookback_terms`` terms,
    which captures trend and seasonality.
    """
    target_index = TERMS.index(parse_term(term))
    enrollments = valid_enrollments(Inputs(spark, input_dir).read(ENROLLMENTS))
    courses = materialize(_build_course_histories(enrollments, target_index))

    actual, *lags = [
        F.coalesce(F.get("totals", F.col("back") + lag), F.lit(0))
        for lag in range(lookback_terms + 1)
    ]
    features = [
        *map(F.log1p, lags[:4]),
        F.log1p(sum(lags[:2])),
        F.log1p(sum(lags)),
        F.lit(1.0),
    ]
    naive_weights = [1.0] + [0.0] * (len(features) - 1)
    samples = courses.withColumn(
        "back", F.explode(F.sequence(F.lit(0), F.col("age") - 1, F.lit(2)))
    )
    training_samples = samples.filter(F.col("back") > 0)
    weights = fit_least_squares(
        training_samples, features, F.log1p(actual), naive_weights
    )

    predicted = F.expm1(F.greatest(weighted_sum(features, weights), F.lit(0.0)))
    return courses.withColumn("back", F.lit(0)).select(
        "course_id",
        lags[0].alias("previous_total"),
        actual.alias("actual_total"),
        predicted.alias("predicted_total"),
    )


def _build_course_histories(enrollments: DataFrame, target_index: int) -> DataFrame:
    """Return the enrollment history of each course that predates the target term.

    ``age`` is measured in terms. ``totals`` holds per-term counts from the target term backwards.
    """
    offsets = enrollments.select(
        "course_id", (target_index - term_index("term")).alias("terms_back")
    )
    totals = F.array(
        *[F.count_if(F.col("terms_back") == lag) for lag in range(target_index + 1)]
    )
    by_course = offsets.groupBy("course_id")
    courses = by_course.agg(F.max("terms_back").alias("age"), totals.alias("totals"))
    return courses.filter(F.col("age") > 0)


@sized_by(ENROLLMENTS, growth=3)
def suggest_next_courses(
    spark: SparkSession, input_dir: str, *, term: str = "25S2", count: int = 5
) -> DataFrame:
    """Return ranked course suggestions for ``term`` for each student enrolled in the previous term.

    Suggestions are based on what students with similar schedules took next, excluding courses the
    student has already taken. Data from ``term`` onwards is not used.
    """
    target_index = TERMS.index(parse_term(term))
    enrollments = valid_enrollments(Inputs(spark, input_dir).read(ENROLLMENTS))
    prior_enrollments = enrollments.filter(F.col("term") < TERMS[target_index])
    history = prior_enrollments.select("student_id", term_index("term"), "course_id")
    suggestions = suggest_items(
        history.toDF("member", "step", "item"), target_index - 1, count
    )
    return suggestions.select("member", "place", "item").toDF(
        "student_id", "place", "course_id"
    )
