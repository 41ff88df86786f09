"""Score toxicity with a weighted lexicon, optionally extended and calibrated on labelled data."""

import re
import unicodedata
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    sample_labelled_documents,
    store,
    sanitize_text,
    with_derived_columns,
)
from rollbook.llm.tasks import apply_arrow_udf
from rollbook.llm.words import shingle_sets

# Maps Cyrillic and Greek homoglyphs to Latin letters and removes invisible characters.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁԛԝ" + "αβεηικνορτυχω",
    "abekmhopctyxsijdqw" + "abenikvoptuxw",
    "\u00ad\u200b\u200c\u200d\u2060\ufeff",
)
# Maps leetspeak digits and symbols to letters. "1" is left as is and matches both "i" and "l".
_LEETSPEAK = str.maketrans("03456789@$", "oeasgtbgas")

_HOMOGLYPH_RUN = re.compile(f"[{''.join(map(chr, _HOMOGLYPHS))}]+")
_WORD = re.compile(r"[@$]?[^\W_]+(?:[@$]+[^\W_]+)*(?:\$\$?(?!\$))?")

# Added to each text's word count so that a single match doesn't dominate a short text's score.
_LENGTH_PRIOR = 100
_STEM_LENGTHS = range(3, 9)
# Minimum ratio of toxic to clean documents containing a learned term.
_MIN_ODDS = 3
# Minimum toxic documents a learned term must cover, and the reduced weight of one already covered.
_MIN_GAIN, _EXPLAINED_GAIN = 2.5, 0.2
# Prior strength of a base lexicon weight, as a pseudo-count of labelled documents.
_PRIOR_DOCUMENTS = 2


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (``stem*``), plus exception phrases that suppress matches.

    The score is ``sigmoid(slope * sqrt(matched weight per word) + intercept)``.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 60.0
    intercept: float = -5.0


# Common English insults. Terms that also have a benign meaning get lower weights.
INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "bastard*", "bitch*", "cretin*", "dumbass*", "fuck*"], 1.0
        ),
        **dict.fromkeys(["idiot*", "imbecil*", "moron*", "scumbag*"], 1.0),
        **dict.fromkeys(
            ["drop dead", "kill yourself", "piece of shit", "shut up"], 1.0
        ),
        **dict.fromkeys(
            ["loser", "losers", "pathetic", "scum", "stupid", "worthless"], 0.8
        ),
        **dict.fromkeys(
            ["clown", "disgusting", "dumb", "filth", "garbage", "jerk", "trash"], 0.5
        ),
    },
    exceptions=(
        "clown fish",
        "dumb terminal",
        "garbage collect*",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "soap scum",
        "take out the trash",
        "trash can",
    ),
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = INSULTS, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the sorted ``toxic_terms`` that matched, without a shuffle.

    Texts are normalized by :func:`fold`, and all terms are matched in one pass of an Aho-Corasick
    automaton. If several terms start at the same word, only the highest-weighted one counts. Null
    and empty texts get the minimum score. Each row, including duplicates, is scored independently.
    """

    def build_score_columns(matches: Column) -> dict[str, Column]:
        clean_odds = F.exp(-lexicon.intercept - lexicon.slope * matches["signal"])
        return {"score": 1 / (1 + clean_odds), "toxic_terms": matches["terms"]}

    return with_derived_columns(
        docs, _match_lexicon(lexicon, text_column), build_score_columns
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = INSULTS,
    label_column: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Extend a lexicon with up to ``max_terms`` words and stems predicting label 1, and calibrate it.

    At most ``max_examples`` labelled documents are used. Near-duplicates are removed so that their
    rare words don't appear predictive. A term's weight is the smoothed fraction of its documents
    that are toxic. Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    is_toxic = F.col(label_column) == 1
    sample = sample_labelled_documents(
        docs, labels, is_toxic, max_examples, id_column, text_column
    )
    fingerprinted = apply_arrow_udf(
        _normalize_and_fingerprint, "struct<text: string, family: bigint>", "text"
    )
    normalized = sample.select("id", "label", fingerprinted.alias("folded"))
    duplicate_groups = normalized.groupBy("folded.family", "label")
    examples = store(
        duplicate_groups.agg(
            F.min("id").alias("id"), F.min_by("folded.text", "id").alias("text")
        )
    )
    if examples.select("label").distinct().count() < 2:
        return base_lexicon

    counts = store(_count_terms(examples, base_lexicon.weights))
    weights = dict(base_lexicon.weights)
    for term, n_toxic, n_clean in counts.filter(F.col("term").isin(*weights)).collect():
        prior = _PRIOR_DOCUMENTS * weights[term]
        weights[term] = (n_toxic + prior) / (n_toxic + n_clean + _PRIOR_DOCUMENTS)
    toxic_examples = examples.filter("label")
    covered = (
        toxic_examples.filter(_match_lexicon(base_lexicon, "text")["signal"] > 0)
        .select("id")
        .collect()
    )
    candidates = _collect_candidate_terms(toxic_examples, counts, max_terms)
    weights |= _select_covering_terms(candidates, weights, {row.id for row in covered})
    return _calibrate(replace(base_lexicon, weights=weights), examples)


def fold(text: str) -> str:
    """Normalize text to lowercase, space-separated words, replacing homoglyphs and leetspeak."""
    lowered = unicodedata.normalize("NFKC", text).lower()
    latinized = _HOMOGLYPH_RUN.sub(
        lambda match: match[0].translate(_HOMOGLYPHS), lowered
    )
    words = _WORD.findall(latinized)
    return " ".join(
        [w if w.isalpha() or w.isdigit() else w.translate(_LEETSPEAK) for w in words]
    )


def _match_lexicon(lexicon: Lexicon, text_column: str) -> Column:
    def match_batch(texts: pa.Array) -> list[tuple[float, list[str]]]:
        automaton = _build_automaton(lexicon)
        return [_match_text(automaton, f" {fold(text)} ") for text in texts.to_pylist()]

    return apply_arrow_udf(
        match_batch,
        "struct<signal: double, terms: array<string>>",
        sanitize_text(text_column),
    )


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton of the lexicon's patterns, keyed by :func:`_skeleton`.

    Patterns include spaces to enforce word boundaries. Exception phrases have a weight of None.
    """
    automaton = ahocorasick.Automaton()
    for term, weight in (
        dict(lexicon.weights) | dict.fromkeys(lexicon.exceptions)
    ).items():
        pattern = f" {fold(term)}" if term.endswith("*") else f" {fold(term)} "
        entries = automaton.get(_skeleton(pattern), ())
        automaton.add_word(_skeleton(pattern), (*entries, (pattern, weight, term)))
    automaton.make_automaton()
    return automaton


def _skeleton(normalized: str) -> str:
    return normalized.replace("i", "1").replace("l", "1")


def _find_occurrences(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple]:
    """Yield (start, inclusive end, weight, term) for each skeleton match verified in the text."""
    for end, entries in (
        automaton.iter(_skeleton(padded_text)) if len(automaton) else ()
    ):
        for pattern, weight, term in entries:
            start = end + 1 - len(pattern)
            if all(
                char in (expected, "1")
                for char, expected in zip(padded_text[start : end + 1], pattern)
            ):
                yield start, end, weight, term


def _match_text(
    automaton: ahocorasick.Automaton, padded_text: str
) -> tuple[float, list[str]]:
    best_by_start: dict[int, tuple[float, str]] = {}
    excluded_positions: set[int] = set()
    for start, end, weight, term in _find_occurrences(automaton, padded_text):
        if weight is None:
            excluded_positions.update(range(start, end))
        else:
            best_by_start[start] = max(
                best_by_start.get(start, (0.0, "")), (weight, term)
            )
    hits = [
        hit for start, hit in best_by_start.items() if start not in excluded_positions
    ]
    density = sum(weight for weight, _ in hits) / (
        padded_text.count(" ") - 1 + _LENGTH_PRIOR
    )
    return density**0.5, sorted({term for _, term in hits})


def _normalize_and_fingerprint(texts: pa.Array) -> list[tuple[str, int]]:
    """Return each normalized text with its MinHash, which near-duplicates usually share."""
    min_hashes = [
        int(shingles[:1].astype(np.int64).sum()) for shingles in shingle_sets(texts, 5)
    ]
    return list(zip(map(fold, texts.to_pylist()), min_hashes))


def _distinct_words(examples: DataFrame) -> DataFrame:
    words = F.array_remove(F.array_distinct(F.split("text", " ")), "")
    return examples.select("id", "label", F.explode(words).alias("word"))


def _explode_word_terms() -> Column:
    stems = [
        F.concat(F.left("word", F.lit(length)), F.lit("*")) for length in _STEM_LENGTHS
    ]
    n_stems = F.greatest(F.length("word") - _STEM_LENGTHS.start + 1, F.lit(0))
    return F.explode(F.slice(F.array("word", *stems), 1, 1 + n_stems)).alias("term")


def _count_terms(examples: DataFrame, base_terms: Collection[str]) -> DataFrame:
    """Return ``toxic`` and ``clean`` document frequencies for base and candidate terms.

    Frequencies are summed per word, so a stem counts a document once per distinct matching word.
    """
    word_counts = _distinct_words(examples).groupBy("word", "label").count()
    n_toxic = F.sum(F.when(F.col("label"), F.col("count")).otherwise(0))
    by_term = word_counts.select(_explode_word_terms(), "label", "count").groupBy(
        "term"
    )
    counts = by_term.agg(
        n_toxic.alias("toxic"), (F.sum("count") - n_toxic).alias("clean")
    )
    return counts.filter((_margin() >= _MIN_GAIN) | F.col("term").isin(*base_terms))


def _margin() -> Column:
    return F.col("toxic") - _MIN_ODDS * F.col("clean")


def _collect_candidate_terms(
    toxic_examples: DataFrame, counts: DataFrame, max_terms: int
) -> list[Row]:
    """Collect the top terms with their document ``ids``, ranked by margin and then specificity."""
    sort_keys = [_margin().desc(), F.length(F.btrim("term", F.lit("*"))).desc(), "term"]
    top_terms = (
        counts.filter(_margin() >= _MIN_GAIN).orderBy(*sort_keys).limit(max_terms)
    )
    doc_terms = _distinct_words(toxic_examples).select("id", _explode_word_terms())
    by_term = doc_terms.join(F.broadcast(top_terms), "term").groupBy(*top_terms.columns)
    return by_term.agg(F.collect_set("id").alias("ids")).orderBy(*sort_keys).collect()


def _select_covering_terms(
    candidates: Iterable[Row], base_terms: Collection[str], covered_ids: set
) -> dict[str, float]:
    """Greedily select candidates that add enough document coverage and overlap no existing term."""
    selected: dict[str, float] = {}
    for term, n_toxic, n_clean, doc_ids in candidates:
        gain = sum(
            _EXPLAINED_GAIN if doc_id in covered_ids else 1 for doc_id in doc_ids
        )
        if gain >= _MIN_GAIN and not any(
            _terms_overlap(term, other) for other in [*base_terms, *selected]
        ):
            selected[term] = n_toxic / (n_toxic + n_clean + _PRIOR_DOCUMENTS)
            covered_ids = covered_ids.union(doc_ids)
    return selected


def _terms_overlap(first: str, second: str) -> bool:
    pairs = ((first, second), (second, first))
    return first == second or any(
        a.endswith("*") and b.startswith(a[:-1]) for a, b in pairs
    )


def _calibrate(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the slope and intercept by Platt scaling, using Newton's method on smoothed labels."""
    rows = examples.select(_match_lexicon(lexicon, "text")["signal"], "label").collect()
    signals, labels = np.array(sorted(rows), float).T
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([signals, np.ones(len(signals))])
    coefficients = np.zeros(2)
    for _ in range(30):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T @ (features * (scores * (1 - scores))[:, None])
        coefficients += np.linalg.pinv(hessian) @ features.T @ (targets - scores)
    return replace(
        lexicon, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )
