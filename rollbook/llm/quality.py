"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    sample_labelled_documents,
    unused_column_name,
    sanitize_text,
    with_derived_columns,
)
from rollbook.llm.tasks import apply_arrow_udf
from rollbook.llm.thresholds import DecisionList, fit_decision_list
from rollbook.llm.words import Words, split_lines, split_words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
    "n_capital_words",
    "n_letterless_words",
)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DecisionList:
    """Fit rules that detect documents labelled 0, training on at most ``max_examples`` documents.

    Only the sample's statistics are collected to the driver. With no labels, the list is empty.
    """
    is_low_quality = F.col(label_column) == 0
    sample = sample_labelled_documents(
        docs, labels, is_low_quality, max_examples, id_column, text_column
    )
    examples = (
        with_derived_columns(sample, _text_statistics("text"), _build_features)
        .drop("text")
        .toArrow()
    )
    training_data = examples.sort_by("id").drop_columns("id").to_pandas()
    return fit_decision_list(
        training_data.drop(columns="label"), training_data["label"]
    )


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``failed_rule`` and ``kept`` without a shuffle.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words inside any 5-gram repeated in the text. A text
    fails the base rules if it has fewer than 10 words or more than 20% of them are in repeated
    5-grams, so null and empty texts fail. ``failed_rule`` is the first learned rule that rejects
    the text. Each row is evaluated independently, including duplicates.
    """
    return with_derived_columns(
        docs,
        _text_statistics(text_column),
        lambda counts: _build_result_columns(counts, rules),
    )


def filter_by_quality(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with columns unchanged."""
    counts_column = unused_column_name(docs)
    with_counts = docs.withColumn(counts_column, _text_statistics(text_column))
    return with_counts.where(
        _build_result_columns(F.col(counts_column), rules)["kept"]
    ).drop(counts_column)


def _build_result_columns(counts: Column, rules: DecisionList) -> dict[str, Column]:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    failed_rule = rules.first_match(_build_features(counts))
    return {name: counts[name] for name in COUNT_COLUMNS} | {
        "base_failed": base_failed,
        "failed_rule": failed_rule,
        "kept": ~base_failed & failed_rule.isNull(),
    }


def _build_features(counts: Column) -> dict[str, Column]:
    n_words, n_lines = (
        F.greatest(counts[name], F.lit(1)) for name in ("n_words", "n_lines")
    )
    return {
        "words": counts["n_words"],
        "symbols_per_word": counts["n_symbols"] / n_words,
        "repeated_word_share": counts["n_repeat_words"] / n_words,
        "repeated_line_share": counts["n_dup_lines"] / n_lines,
        "doubled_word_share": counts["n_doubled_words"] / n_words,
        "capital_word_share": counts["n_capital_words"] / n_words,
        "letterless_word_share": counts["n_letterless_words"] / n_words,
        "mean_word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
    }


def _text_statistics(text_column: str) -> Column:
    fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    return apply_arrow_udf(
        _compute_counts, f"struct<{fields}>", sanitize_text(text_column)
    )


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(
            words.owners, vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    distinct_lines = np.unique(lines.codes.astype(np.int64) * len(texts) + lines.owners)
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    counts = {
        "n_words": count_per_text(words.owners),
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]"),
        "n_dup_lines": count_per_text(lines.owners)
        - count_per_text(distinct_lines % len(texts)),
        "n_repeat_words": count_per_text(words.owners[_repeated_ngram_mask(words)]),
        "n_lines": count_per_text(lines.owners),
        "n_doubled_words": count_per_text(words.owners[1:][repeats_previous]),
        "n_capital_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_over_words(
            pc.match_substring_regex(words.vocabulary, r"^\PL*$")
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-grams are grouped by prefix, one word at a time, and pruned once their prefix is unique.
    """
    max_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-max_offset] == words.owners[max_offset:])
    group_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = (
            group_ids.astype(np.int64) * len(words.vocabulary)
            + words.codes[starts + offset]
        )
        group_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
