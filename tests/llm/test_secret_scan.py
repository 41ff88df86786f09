"""Tests for secret scanning. All credentials are randomly generated or dummy values."""

import hashlib
import math
import random
import re
import string

import pytest

from rollbook.llm.automata import infer_automaton
from rollbook.llm.credential_examples import generate_credential_examples
from rollbook.llm.jobs import secret_report
from rollbook.llm.secret_scan import PATTERNS, Formats, find_secrets, learn_formats
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import create_df, collect_rows

BASE62 = string.ascii_letters + string.digits
HEX = string.digits + "abcdef"


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_matches(text: str) -> list[str]:
    assignment_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.ASCII)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


@pytest.fixture(scope="module")
def formats(spark) -> Formats:
    return learn_formats(generate_credential_examples(spark))


def test_state_merging_preserves_prefix_and_reduces_body_to_few_states():
    automaton = infer_automaton(
        [f"zq_{random_string(seed, HEX, 30)}" for seed in range(200)]
    )
    assert 4 <= len(automaton.moves) <= 40
    for transitions in automaton.moves:
        assert sum(
            math.exp(log_prob) for log_prob, _ in transitions.values()
        ) == pytest.approx(1)
    body = random_string(999, HEX, 30)
    valid_log_likelihood = automaton.log_likelihood(f"zq_{body}")
    assert valid_log_likelihood == pytest.approx(-30 * math.log(16), abs=7)
    for invalid_token in (f"qz_{body}", f"zq_{body.upper()}", f"zq_{body[:20]}"):
        assert automaton.log_likelihood(invalid_token) < valid_log_likelihood - 10


def test_learned_formats_classify_held_out_examples(spark, formats):
    held_out_rows = (
        generate_credential_examples(spark, 260)
        .subtract(generate_credential_examples(spark))
        .collect()
    )
    predictions = [(row, *formats.best_match(row.value)) for row in held_out_rows]
    correctly_classified = [
        log_odds >= 8 and name == row.format
        for row, log_odds, name in predictions
        if row.secret
    ]
    assert sum(correctly_classified) >= 0.98 * len(correctly_classified)
    assert not any(log_odds >= 8 for row, log_odds, _ in predictions if not row.secret)


def test_learned_formats_detect_secrets_missed_by_patterns_and_ignore_benign_text(
    spark, formats
):
    token = f"ghp_{random_string(1, BASE62, 36)}"
    long_text = prose(1, 100_000)
    benign_text = (
        "4111111111111111 Donaudampfschifffahrtsgesellschaft MAX_OPEN_FILE_HANDLES "
    )
    benign_text += "getElementsByClassName 123e4567-e89b-12d3-a456-426614174000 a-very-long-page-name"
    url_text = f"😀 https://x.example/{token}."
    docs_df = documents(
        spark, [url_text, f"{long_text} {token}", benign_text, None, ""]
    )
    results = find_secrets(with_clashing_columns(docs_df), formats).collect()
    assert [[span[:3] for span in row.secrets] for row in results] == [
        [("github_token", 20, 60)],
        [("github_token", len(long_text) + 1, len(long_text) + 41)],
        [],
        [],
        [],
    ]


def test_learn_formats_ignores_null_examples(spark):
    examples_df = create_df(
        spark, "format string, secret boolean, value string", [("key", True, None)]
    )
    assert learn_formats(examples_df) == Formats({}, {})
    assert Formats({}, {}).best_match("anything")[0] == -math.inf


def test_report_includes_all_fixed_pattern_matches(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "=",
        ": ",
        " = '",
        '"',
        "é😀",
    ]
    fragments += [" ", "\n", "AKIA", "ABCDEFGH", "0123456789ab", "abc", "x.y-z"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=150)) for seed in range(300)
    ] + [None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted(collect_rows(secret_report(spark, str(tmp_path))))
    for text, (_, *counts, digest, spans) in zip(texts, report, strict=True):
        expected_spans = reference_matches(text or "")
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.split(":")[0] in PATTERNS
        ] == expected_spans
    assert all(any(row[column] for row in report) for column in (1, 2, 3))


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    docs_df = documents(
        spark, ["😀 Token = 'abcdef'", "password=abcde", f"secret:{'a1' * 12}"]
    )
    results = find_secrets(docs_df, Formats({}, {})).collect()
    assert [[span[:3] for span in row.secrets] for row in results] == [
        [("assign", 2, 17)],
        [],
        [("assign", 0, 31), ("hex", 7, 31)],
    ]
