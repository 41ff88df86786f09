import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollbook.llm.corpus import sample_labelled_documents
from rollbook.llm.jobs import read_table
from rollbook.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from rollbook.llm.thresholds import Condition, DecisionList, Rule, fit_decision_list
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import final_plan, create_df, collect_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\u00a0break and\x1cseparator 😀 e\u0301",
    "a#b *$% & |<>",
    "same\nsame\n\n\n \n \nsame\r\nsame ",
    "x x x x x",
    "x x x x x x",
    "a b c d e f a b c d e",
    "a b c d",
    "e a b c d e",
    f"{prose(1, 5)} {prose(2, 40)} {prose(1, 5)}",
    f"{prose(1, 5)} {prose(2, 39)} {prose(1, 5)}",
    prose(3, 200_000),
]


def reference_quality_metrics(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_reference(spark, sample_dir):
    sample_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    evaluated_df = evaluate_quality(
        documents(spark, EDGE_CASE_TEXTS).union(sample_df), DecisionList()
    )
    for text, is_kept, *metrics in collect_rows(
        evaluated_df.select("text", "kept", *BASE_COLUMNS)
    ):
        assert tuple(metrics) == reference_quality_metrics(text)
        assert is_kept is not metrics[-1]


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    features = pd.DataFrame(
        [(x, y) for x in range(30) for y in range(30)], columns=["x", "y"]
    )
    true_labels = ((features.x > 19) & (features.y <= 9)) | (features.x <= 2)
    noisy_labels = true_labels ^ (features.index % 97 == 50)
    shuffled = features.sample(frac=1, random_state=1)
    decision_list = fit_decision_list(shuffled, noisy_labels[shuffled.index])
    predictions = pd.concat(
        [rule.holds(features) for rule in decision_list.rules], axis=1
    ).any(axis=1)
    assert (predictions == true_labels).mean() >= 0.99
    assert len(decision_list.rules) <= 4


def test_reports_first_matching_rule(spark):
    length_rule = Rule((Condition("words", False, 20),))
    symbol_rule = Rule(
        (Condition("symbols_per_word", True, 0.5), Condition("words", True, 5))
    )
    docs_df = documents(
        spark, [prose(1, 12) + "*" * 9, prose(1, 30) + "*" * 20, prose(1, 30)]
    )
    evaluated_df = evaluate_quality(docs_df, DecisionList((length_rule, symbol_rule)))
    assert collect_rows(evaluated_df.select("failed_rule", "kept")) == [
        ("words <= 20", False),
        ("symbols_per_word > 0.5 and words > 5", False),
        (None, True),
    ]


def test_learned_rules_classify_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    evaluated_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, labels_df.where(~is_held_out))
    )
    passed_base_df = evaluated_df.where("not base_failed").join(
        labels_df.where(is_held_out), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(passed_base_df.select("quality", "kept")))
    assert confusion_matrix[0, False] >= 5
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, None), (None, 0)]])
def test_learns_no_rules_without_low_quality_examples(spark, labels):
    docs_df = documents(spark, [prose(1), None])
    assert (
        learn_quality_rules(
            docs_df, create_df(spark, "doc_id bigint, quality int", labels)
        ).rules
        == ()
    )


def test_sampling_respects_size_limit_and_skips_conflicting_labels(spark):
    docs_df = documents(spark, map(prose, range(200)))
    labels_df = create_df(
        spark,
        "doc_id bigint, quality int",
        [*[(doc_id, 1) for doc_id in range(200)], (7, 0)],
    )

    def sample_doc_ids(limit: int) -> list[int]:
        is_low_quality = F.col("quality") == 0
        df = sample_labelled_documents(
            docs_df.union(docs_df), labels_df, is_low_quality, limit, "doc_id", "text"
        )
        return sorted(row.id for row in df.collect())

    assert len(sample_doc_ids(10)) == 10
    assert sample_doc_ids(1000) == [doc_id for doc_id in range(200) if doc_id != 7]


def test_filter_preserves_columns_and_evaluates_udf_once_without_shuffle(spark):
    docs_df = with_clashing_columns(documents(spark, [prose(1), None])).withColumn(
        "kept", F.lit("?")
    )
    filtered_df = filter_by_quality(docs_df, DecisionList())
    assert filtered_df.collect() == docs_df.limit(1).collect()
    assert final_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in final_plan(filtered_df)
