"""Tests comparing estimates to exact values, and predictions to naive baselines on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from rollbook.plans.planning.estimates import (
    approx_class_size_quantiles,
    approx_frequent_courses,
    approx_students_per_program,
)
from rollbook.plans.planning.predictions import (
    forecast_course_demand,
    predict_inactive_students,
    suggest_next_courses,
)
from tests.odd_registry import generate_edge_case_rows
from tests.support import connect_duckdb, collect_rows, write_registry


@pytest.fixture(params=["sample_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "sample_dir"])
def realistic_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_student_counts_are_within_tolerance(spark, any_dir):
    counts = connect_duckdb(any_dir).execute("""
        SELECT program_id, 2000 + term[1:2]::INTEGER AS term_year, count(DISTINCT student_id)
        FROM valid_enrollments JOIN students USING (student_id)
        GROUP BY program_id, ROLLUP (term_year)
        """)
    exact = {(program, year): count for program, year, count in counts.fetchall()}
    estimates = collect_rows(approx_students_per_program(spark, any_dir))
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for program, year, estimate in estimates:
        assert estimate == pytest.approx(exact[program, year], rel=0.05, abs=2)


def test_class_size_quantiles_are_within_half_a_percentile(spark, any_dir):
    class_sizes = connect_duckdb(any_dir).execute("""
        SELECT term, list(size ORDER BY size)
        FROM (SELECT term, count(*) AS size FROM valid_enrollments GROUP BY term, course_id)
        GROUP BY term
        """)
    exact = dict(class_sizes.fetchall())
    estimates = collect_rows(approx_class_size_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in estimates} == {
        t: len(sizes) for t, sizes in exact.items()
    }
    for term, count, *quantiles in estimates:
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = math.ceil((probability + 0.005) * count)
            assert size in exact[term][min_rank - 1 : max_rank]


def assert_frequent_courses_found(spark, data_dir):
    query = "SELECT course_id, count(*) FROM enrollments WHERE course_id NOT NULL GROUP BY ALL"
    exact = dict(connect_duckdb(data_dir).execute(query).fetchall())
    total = sum(exact.values())
    estimates = dict(collect_rows(approx_frequent_courses(spark, data_dir)))
    assert {course for course, count in exact.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for course, estimate in estimates.items():
        assert exact[course] >= 0.001 * total
        assert abs(estimate - exact[course]) <= 0.001 * total


def test_frequent_courses_are_found(spark, any_dir):
    assert_frequent_courses_found(spark, any_dir)


def test_frequent_courses_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    frequent = [course for course in range(100) for _ in range(100 + 5 * course)]
    courses = np.random.default_rng(0).permutation([*frequent, *range(100, 120_000)])
    data_dir = write_registry(
        tmp_path, enrollments=[(1, course) for course in courses.tolist()]
    )
    assert_frequent_courses_found(spark, data_dir)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (
        (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_inactivity_scores_match_recency_baseline_and_beat_base_rate(
    spark, realistic_dir
):
    students = connect_duckdb(realistic_dir).execute("""
        SELECT student_id, active, coalesce(max(term), '') AS last_term
        FROM students LEFT JOIN valid_enrollments USING (student_id)
        GROUP BY ALL
        """)
    scores = predict_inactive_students(spark, realistic_dir).toPandas()
    scored = students.df().merge(scores, how="outer", validate="one_to_one")
    assert scored.inactive_probability.between(0, 1).all()

    labeled = scored.dropna(subset="active")
    inactive = ~labeled.active.astype(bool)
    probability = labeled.inactive_probability
    baseline_auc = area_under_curve(-labeled.last_term.rank(), inactive)
    assert area_under_curve(probability, inactive) >= baseline_auc - 0.02
    assert ((probability - inactive) ** 2).mean() < (
        (inactive.mean() - inactive) ** 2
    ).mean()


def test_student_label_does_not_leak_into_own_score(spark, tmp_path):
    def compute_scores(active: bool) -> dict[int, float]:
        students = [
            {"student_id": n, "active": active if n == 3 else n % 3 > 0}
            for n in range(30)
        ]
        data_dir = tmp_path / str(active)
        write_registry(
            data_dir,
            students=students,
            enrollments=generate_edge_case_rows(1)["enrollments"],
        )
        return dict(collect_rows(predict_inactive_students(spark, str(data_dir))))

    scores_if_active = compute_scores(True)
    scores_if_inactive = compute_scores(False)
    assert scores_if_active[3] == scores_if_inactive[3]
    assert scores_if_active != scores_if_inactive


@pytest.mark.parametrize("flag", [True, False, None])
def test_scores_are_probabilities_when_all_labels_are_equal(spark, tmp_path, flag):
    students = [{"student_id": student_id, "active": flag} for student_id in range(30)]
    data_dir = write_registry(
        tmp_path,
        students=students,
        enrollments=generate_edge_case_rows(1)["enrollments"],
    )
    scores = dict(collect_rows(predict_inactive_students(spark, data_dir)))
    assert len(scores) == 30 and all(0 < score < 1 for score in scores.values())


def test_forecast_beats_previous_term_baseline(spark, realistic_dir):
    totals = connect_duckdb(realistic_dir).execute("""
        SELECT course_id, count(*) FILTER (term = '25S1'), count(*) FILTER (term = '25S2')
        FROM valid_enrollments GROUP BY course_id HAVING min(term) < '25S2'
        """)
    forecast = collect_rows(forecast_course_demand(spark, realistic_dir))
    assert Counter(row[:3] for row in forecast) == Counter(totals.fetchall())
    previous, actual, predicted = np.log1p([row[1:] for row in forecast]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.abs(predicted - actual).mean() < np.abs(previous - actual).mean()


def test_target_term_does_not_leak_into_forecast_or_suggestions(spark, tmp_path):
    known = generate_edge_case_rows(1)["enrollments"]
    future = [(student, 3, term) for student in range(50) for term in ("25S2", "26S1")]
    data_dirs = [
        write_registry(tmp_path / "known", enrollments=known),
        write_registry(tmp_path / "future", enrollments=known + future),
    ]
    forecasts = [
        {
            row[0]: row[-1]
            for row in collect_rows(forecast_course_demand(spark, data_dir))
        }
        for data_dir in data_dirs
    ]
    suggestions = [
        sorted(collect_rows(suggest_next_courses(spark, data_dir)))
        for data_dir in data_dirs
    ]
    assert forecasts[0] == pytest.approx(forecasts[1])
    assert suggestions[0] == suggestions[1]


def count_suggestion_hits(spark, data_dir) -> tuple[int, int]:
    """Validate the suggestions and count students with a hit, for the model and a popularity baseline."""
    past_courses = defaultdict(set)
    next_courses = defaultdict(set)
    continuing_students, popularity = set(), Counter()
    for student, course, term in (
        connect_duckdb(data_dir).execute("FROM valid_enrollments").fetchall()
    ):
        if term < "25S2":
            past_courses[student].add(course)
            popularity[course] += 1
        if term == "25S1":
            continuing_students.add(student)
        if term == "25S2":
            next_courses[student].add(course)
    suggestions = defaultdict(list)
    for student, rank, course in sorted(
        collect_rows(suggest_next_courses(spark, data_dir))
    ):
        suggestions[student].append(course)
        assert rank == len(suggestions[student]) and student in continuing_students

    most_popular = sorted(popularity, key=lambda course: (-popularity[course], course))
    hits = baseline_hits = 0
    for student in continuing_students:
        baseline_courses = [
            course for course in most_popular if course not in past_courses[student]
        ][:5]
        suggested_courses = set(suggestions[student])
        assert (
            len(suggested_courses) == len(suggestions[student]) == len(baseline_courses)
        )
        assert (
            suggested_courses <= popularity.keys()
            and not suggested_courses & past_courses[student]
        )
        hits += bool(suggested_courses & next_courses[student])
        baseline_hits += bool(next_courses[student].intersection(baseline_courses))
    return hits, baseline_hits


def test_suggestions_beat_popularity_baseline(spark, realistic_dir):
    hits, baseline_hits = count_suggestion_hits(spark, realistic_dir)
    assert hits > baseline_hits


def test_suggestions_fill_top_five_when_enough_courses_are_eligible(spark, odd_dir):
    count_suggestion_hits(spark, odd_dir)
