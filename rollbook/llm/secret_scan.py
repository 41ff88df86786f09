"""Detect credentials using three fixed regexes and formats learned from labelled examples."""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.automata import Automaton, infer_automaton
from rollbook.llm.corpus import sanitize_text
from rollbook.llm.tasks import apply_arrow_udf

# Maps each built-in kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Candidates for the learned formats: long runs of token characters, optionally joined by dots.
_CANDIDATE = r"[A-Za-z0-9_-]{16,}(?:\.[A-Za-z0-9_-]{16,})*"
# Log-probability of each character, and of end-of-string, under the uniform background model.
_BACKGROUND_LOG_PROB = -math.log(66)

_SPANS = "array<struct<kind: string, start: int, end: int, log_odds: double>>"
Span = tuple[str, int, int, float | None]


@dataclass(frozen=True)
class Formats:
    """Automata for secrets and for harmless lookalikes, keyed by format name."""

    secret: Mapping[str, Automaton]
    harmless: Mapping[str, Automaton]

    def best_match(self, candidate: str) -> tuple[float, str]:
        """Return the log-odds and name of the most likely secret format.

        The log-odds are relative to the best of the harmless formats and the background model.
        """
        harmless_scores = [
            automaton.log_likelihood(candidate) for automaton in self.harmless.values()
        ]
        baseline = max([_BACKGROUND_LOG_PROB * (len(candidate) + 1), *harmless_scores])
        log_odds = (
            (a.log_likelihood(candidate) - baseline, name)
            for name, a in self.secret.items()
        )
        return max(log_odds, default=(-math.inf, ""))


def learn_formats(examples: DataFrame, max_per_format: int = 200) -> Formats:
    """Infer an automaton for each ``format`` from at most ``max_per_format`` distinct values.

    ``examples`` has the columns ``format``, ``secret`` and ``value``; rows containing a null are
    dropped. Each format is learned in its own task, and only the automata are collected.
    """
    sample_window = Window.partitionBy("format", "secret").orderBy(
        F.xxhash64("value"), "value"
    )
    deduplicated = examples.select("format", "secret", "value").dropna().distinct()
    sampled = deduplicated.withColumn("n", F.row_number().over(sample_window)).filter(
        F.col("n") <= max_per_format
    )
    grouped = sampled.groupBy("format", "secret").agg(
        F.collect_list("value").alias("values")
    )

    def infer_automata(samples: pa.Array) -> list[str]:
        return [
            infer_automaton(sorted(sample)).to_json() for sample in samples.to_pylist()
        ]

    rows = grouped.select(
        "format", "secret", apply_arrow_udf(infer_automata, "string", "values")
    ).collect()
    secret, harmless = (
        {
            name: Automaton.from_json(serialized)
            for name, label, serialized in rows
            if label == is_secret
        }
        for is_secret in (True, False)
    )
    return Formats(secret, harmless)


def find_secrets(
    docs: DataFrame,
    formats: Formats,
    min_log_odds: float = 8.0,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected span.

    A span is either a full match of one of ``PATTERNS`` (so an assignment starts at its keyword)
    or a candidate whose best secret format scores at least ``min_log_odds``. The latter uses the
    format name as its ``kind`` and also sets ``log_odds``.

    Spans of different kinds may overlap. They are sorted by start offset; on ties, regex matches
    come first, in ``PATTERNS`` order. Offsets are zero-based code points with an exclusive end.
    Null and empty texts have no spans. Each row, including duplicates, is scanned independently
    without a shuffle.
    """

    def scan_batch(texts: pa.Array) -> list[list[Span]]:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in PATTERNS.items():
            for row_index, match in _find_matches(texts, pattern):
                if len(match[match.lastindex]) >= min_length:
                    spans[row_index].append((kind, *match.span(), None))
        for row_index, match in _find_matches(texts, _CANDIDATE):
            log_odds, format_name = formats.best_match(match[0])
            if log_odds >= min_log_odds:
                spans[row_index].append((format_name, *match.span(), log_odds))
        return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]

    return docs.withColumn(
        "secrets", apply_arrow_udf(scan_batch, _SPANS, sanitize_text(text_column))
    )


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering rows with Arrow's much faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in compiled.finditer(texts[row_index].as_py()):
            yield row_index, match
