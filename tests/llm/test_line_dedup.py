import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rollbook.llm import edit_join
from rollbook.llm.edit_distance import (
    bigram_parity_sketch,
    may_be_within_distance,
    with_segments,
    within_edit_distance,
)
from rollbook.llm.line_dedup import drop_duplicate_lines
from tests.llm.support import (
    documents,
    edit_distance,
    apply_random_edits,
    prose,
    with_clashing_columns,
)
from tests.support import collect_multiset, create_df, collect_rows


def reference_deduplicate(
    texts: list[str], max_edits: int, min_near_chars: int
) -> list[tuple]:
    seen_lines, results = [], []

    def is_near_duplicate(line: str, other: str) -> bool:
        meets_min_length = min(len(line), len(other)) >= min_near_chars
        has_similar_length = abs(len(line) - len(other)) <= max_edits
        return (
            meets_min_length
            and has_similar_length
            and edit_distance(line, other) <= max_edits
        )

    for doc_id, text in enumerate(texts):
        retained_lines, exact_count, near_count = [], 0, 0
        for line in text.split("\n"):
            if line in seen_lines:
                exact_count += 1
            elif line.strip() and any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                near_count += 1
            else:
                retained_lines.append(line)
            seen_lines += [line] if line.strip() else []
        results.append((doc_id, "\n".join(retained_lines), exact_count, near_count))
    return results


@pytest.mark.parametrize(
    ("max_edits", "step"), [(0, 4), (1, 4), (2, 4), (2, 1), (5, 1)]
)
def test_banded_edit_distance_is_exact_and_filters_have_no_false_negatives(
    spark, max_edits, step
):
    rng = random.Random(max_edits)
    left_texts = [
        "".join(rng.choices("abé😀", k=rng.randint(0, 90))) for _ in range(400)
    ] + [""] * 20
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 1)))
        for text in left_texts
    ]
    left, right = F.col("left"), F.col("right")
    pairs_df = create_df(spark, "left string, right string", pairs)
    indexed_df = with_segments(pairs_df, "left", max_edits, step)
    indexed_df = indexed_df.withColumn(
        "index", F.filter("segments", lambda segment: segment["indexed"])
    )
    result_df = with_segments(indexed_df, "right", max_edits, step).select(
        left,
        right,
        within_edit_distance(left, right, max_edits),
        may_be_within_distance(
            bigram_parity_sketch(left), bigram_parity_sketch(right), max_edits
        )
        & F.arrays_overlap("index.key", "segments.key"),
    )
    for left_text, right_text, is_within_distance, passes_filters in collect_rows(
        result_df
    ):
        assert is_within_distance == (edit_distance(left_text, right_text) <= max_edits)
        assert passes_filters or not is_within_distance


def test_line_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    originals = [prose(seed, rng.randint(1, 9)) for seed in range(25)] + ["", "  "]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
            for _ in range(6)
        )
        for _ in range(50)
    ]
    expected = reference_deduplicate(texts, 2, 12)
    result_df = drop_duplicate_lines(
        documents(spark, texts).repartition(3), 2, 12, with_counts=True
    )
    assert sorted(collect_rows(result_df)) == expected
    assert sum(near_count for *_, near_count in expected) > 50


def test_skewed_templates_are_reindexed_without_missing_duplicates(spark, monkeypatch):
    rng = random.Random(2)
    lines = [f"Posted in the archive by {prose(seed, 6)[:16]}" for seed in range(60)]
    lines += [f"You are visitor {rng.randrange(10**7)} on our page" for _ in range(120)]
    lines += [
        f"This is the page with the number {n}" for n in rng.sample(range(1000), 60)
    ]
    lines += [apply_random_edits(rng, line, 2) for line in lines[::20]]
    reindex_spy = Mock(wraps=edit_join._finer_entries)
    monkeypatch.setattr(edit_join, "CROWDED_COMPARISONS", 8)
    monkeypatch.setattr(edit_join, "_finer_entries", reindex_spy)
    result_df = drop_duplicate_lines(documents(spark, lines), with_counts=True)
    assert sorted(collect_rows(result_df)) == reference_deduplicate(lines, 2, 32)
    assert reindex_spy.call_count > 1


def test_handles_null_blank_duplicate_and_long_documents(spark):
    long_text = prose(1, 20_000)
    rows = [
        (None, "shared\nlast"),
        (1, "shared\n\ntwice\ntwice"),
        (1, "shared\n\ntwice\ntwice"),
        (2, None),
        (3, ""),
        (4, "shared"),
        (5, f"{long_text}\nshares"),
        (6, f"x{long_text[:-1]}\n\n"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_multiset(result_df.select("doc_id", "text")) == {
        (None, "last"): 1,
        (1, "shared\n\ntwice"): 2,
        (2, None): 1,
        (3, ""): 1,
        (4, ""): 1,
        (5, f"{long_text}\nshares"): 1,
        (6, "\n"): 1,
    }


def test_reindexed_entries_skip_lookup_against_resolved_lines(spark, monkeypatch):
    rng = random.Random(3)
    lines = [f"You are visitor {rng.randrange(10**7)} on our page" for _ in range(120)]
    mark_present_spy = Mock(wraps=edit_join.mark_present)
    reindex_spy = Mock(wraps=edit_join._finer_entries)
    monkeypatch.setattr(edit_join, "CROWDED_COMPARISONS", 8)
    monkeypatch.setattr(edit_join, "mark_present", mark_present_spy)
    monkeypatch.setattr(edit_join, "_finer_entries", reindex_spy)
    lines_df = create_df(spark, "line bigint, text string", enumerate(lines))
    candidates_df = with_segments(lines_df, "text", 2, edit_join.FIRST_STEP).select(
        "line",
        F.col("line").alias("place"),
        "text",
        F.col("segments.key").alias("shared"),
    )
    edit_join.find_near_duplicates(candidates_df, 2)
    first_df, *later_dfs = [call.args[0] for call in mark_present_spy.call_args_list]
    assert reindex_spy.called and all(
        "settled" in call.args[0].columns for call in reindex_spy.call_args_list
    )
    assert later_dfs[0].count() <= first_df.count() and all(
        "rest" in df.columns for df in later_dfs
    )
