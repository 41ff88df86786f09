"""Detect license texts and notices by aligning documents with templates."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.corpus import sanitize_text
from rollbook.llm.license_templates import Template
from rollbook.llm.patience import align
from rollbook.llm.tasks import apply_arrow_udf

_WORD = re.compile(r"[^\W_]+")
# Window size relative to the template length, allowing for names, years and other insertions.
_WINDOW_SCALE = 1.25

_MATCHES = "array<struct<license: string, start: int, end: int, coverage: double>>"


class _TokenizedTemplate(NamedTuple):
    """A template's words, their frequencies, and the minimum number required for a match."""

    license: str
    words: list[str]
    counts: Counter
    needed: int


class _Match(NamedTuple):
    """A match from word ``first`` through ``last``; ``fit`` is aligned minus unaligned words."""

    fit: int
    license: str
    first: int
    last: int
    coverage: float


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template],
    min_coverage: float = 0.9,
    text_column: str = "text",
) -> DataFrame:
    """Add ``license_matches`` (``license``, ``start``, ``end``, ``coverage``) without a shuffle.

    Coverage is the fraction of a template's words that appear in order and close together in the
    text, ignoring case and punctuation. When matches overlap, the best-scoring one is kept, with
    ties broken by license name. Matches are sorted by start. Offsets are zero-based code point
    indices with an exclusive end. Null and empty texts have no matches. Each row is scanned
    independently.
    """
    tokenized_templates = []
    for license_id, text in templates:
        if words := _tokenize(text):
            min_words = max(math.ceil(round(min_coverage * len(words), 9)), 1)
            tokenized_templates.append(
                _TokenizedTemplate(license_id, words, Counter(words), min_words)
            )
    vocabulary = frozenset(
        word for template in tokenized_templates for word in template.words
    )

    def scan(texts: pa.Array) -> list[list[tuple]]:
        return [
            _match_licenses(text, tokenized_templates, vocabulary)
            for text in texts.to_pylist()
        ]

    return docs.withColumn(
        "license_matches", apply_arrow_udf(scan, _MATCHES, sanitize_text(text_column))
    )


def _tokenize(text: str) -> list[str]:
    return " ".join(_WORD.findall(text)).lower().replace("licence", "license").split()


def _match_licenses(
    text: str, templates: Sequence[_TokenizedTemplate], vocabulary: frozenset[str]
) -> list[tuple]:
    words = _tokenize(text)
    shared_words = vocabulary.intersection(words)
    # Prune templates: each distinct word missing from the text leaves at least one word unmatched.
    candidates = [
        t
        for t in templates
        if len(t.words) - len(t.counts.keys() - shared_words) >= t.needed
    ]
    matches = [
        match
        for template in candidates
        for match in _find_template_matches(words, template)
    ]
    if not matches:
        return []
    spans = [word.span() for word in _WORD.finditer(text)]
    covered, selected = bytearray(len(words)), []
    for _, license_id, first, last, coverage in sorted(
        matches, key=lambda m: (-m.fit, m.license)
    ):
        if not any(covered[first : last + 1]):
            covered[first : last + 1] = [True] * (last + 1 - first)
            selected.append((license_id, spans[first][0], spans[last][1], coverage))
    return sorted(selected, key=lambda match: match[1])


def _find_template_matches(
    words: Sequence[str], template: _TokenizedTemplate
) -> Iterator[_Match]:
    """Yield matches by aligning each sliding window that contains enough of the template's words.

    Aligning within a window keeps anchors unique even when the text repeats the license.
    """
    window_size = int(_WINDOW_SCALE * len(template.words))
    max_missing = len(template.words) - template.needed
    window_counts: Counter = Counter()
    start = overlap = 0
    for end, word in enumerate(words):
        if word not in template.counts or end < start:
            continue
        window_counts[word] += 1
        overlap += window_counts[word] <= template.counts[word]
        while start <= end - window_size:
            if (evicted := words[start]) in template.counts:
                overlap -= window_counts[evicted] <= template.counts[evicted]
                window_counts[evicted] -= 1
            start += 1
        if overlap < template.needed:
            continue
        pairs = align(words[start : end + 1 + max_missing], template.words)
        if len(pairs) >= template.needed:
            first = start + pairs[0][0]
            last = start + pairs[-1][0]
            n_unaligned = len(template.words) + (last + 1 - first) - 2 * len(pairs)
            coverage = len(pairs) / len(template.words)
            yield _Match(
                len(pairs) - n_unaligned, template.license, first, last, coverage
            )
            window_counts = Counter()
            start = last + 1
            overlap = 0
