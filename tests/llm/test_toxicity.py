"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import zlib
from collections import Counter

import pytest

from rollbook.llm.jobs import read_table, toxicity_scores
from rollbook.llm.toxicity import INSULTS, Lexicon, fold, learn_lexicon, score_toxicity
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import create_df, collect_rows


def score_texts(spark, texts, lexicon=INSULTS) -> list[tuple]:
    docs_df = with_clashing_columns(documents(spark, texts))
    return collect_rows(score_toxicity(docs_df, lexicon).select("score", "toxic_terms"))


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You p4th3tic idi07!!", "you pathetic idiot"),
        ("dis9u5tin6 9ar8a9e", "disgusting garbage"),
        ("ѕtuріd ＭＯＲＯＮ", "stupid moron"),
        ("lo\u200bser $cum dumba$$", "loser scum dumbass"),
        ("trash$$$ room 455,  déjà_vu", "trash room 455 déjà vu"),
    ],
)
def test_fold_normalizes_obfuscated_words(text, folded):
    assert fold(text) == fold(folded) == folded


def test_matches_whole_words_stems_and_phrases_unless_allowlisted(spark):
    cases = {
        "A 1oser, and IDIOTS too. Shut\nup!": ["idiot*", "loser", "shut up"],
        "k111 yourself, 1d10t": ["idiot*", "kill yourself"],
        "A closer look at the oxymoron and the ciown": [],
        "Put it in the trash can, near the clown fish.": [],
        "Take out the trash, you trash": ["trash"],
    }
    assert [terms for _, terms in score_texts(spark, cases)] == list(cases.values())


def test_score_increases_with_term_weight_and_decreases_with_text_length(spark):
    texts = [
        None,
        "",
        prose(1),
        f"{prose(1, 200_000)} idiot",
        "clown",
        "idiot",
        "idiot idiot",
    ]
    scores = [score for score, _ in score_texts(spark, texts)]
    assert 0 < scores[0] == scores[1] == scores[2] < scores[3] < scores[4] < 0.5
    assert 0.5 < scores[5] < scores[6] <= 1
    assert score_texts(spark, ["idiot"], Lexicon({})) == [(scores[0], [])]


def test_learn_lexicon_learns_stem_and_ignores_words_from_duplicated_document(spark):
    texts = [prose(n) for n in range(80)]
    texts += [
        f"{prose(n)} quaxel{'aeiou'[n % 5]} quaxel{'aeiou'[n % 3]}s"
        for n in range(80, 92)
    ]
    texts += [f"{prose(99)} idiot moron"] * 40
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", enumerate([0] * 80 + [1] * 52)
    )
    lexicon = learn_lexicon(documents(spark, texts), labels_df)
    assert lexicon.weights.keys() - INSULTS.weights.keys() == {"quaxel*"}
    unseen_texts = [f"{prose(200)} Qu4xelish quaxelry", prose(99)]
    assert [score >= 0.5 for score, _ in score_texts(spark, unseen_texts, lexicon)] == [
        True,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, None), (None, 0)]])
def test_learn_lexicon_returns_base_lexicon_when_label_class_is_missing(spark, labels):
    docs_df = documents(spark, ["idiot", None])
    assert (
        learn_lexicon(docs_df, create_df(spark, "doc_id bigint, toxic int", labels))
        == INSULTS
    )


def test_holdout_predictions_meet_recall_and_false_positive_thresholds(
    spark, sample_dir
):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = toxicity_scores(spark, sample_dir).join(labels_df, "doc_id")
    rows = collect_rows(scores_df.select("doc_id", "held_out", "toxic", "predicted"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    confusion_matrix = Counter(
        (toxic, predicted) for _, held_out, toxic, predicted in rows if held_out
    )
    assert confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
