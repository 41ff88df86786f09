"""Test strict JSON parsing against Python's parser. The malformed documents are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollbook.functions.json_text import is_json, json_scalar
from tests.support import evaluate

WELL_FORMED = [
    "{}",
    "[]",
    ' \n{"a":1}\t\r',
    '{"a":1,"a":2}',
    '["it\'s"]',
    "[-0.5e+3,true,null]",
]
MALFORMED = [
    *[
        "",
        " ",
        "1",
        '"s"',
        "null",
        "{'a':1}",
        "['a']",
        "{a:1}",
        "{1:2}",
        "[1,]",
        '{"a":1,}',
    ],
    *[
        '{"a":1} x',
        "{},{}",
        "{}]",
        "{}}]",
        '{},"b":1',
        "[1]]",
        "[1}",
        "[[1]",
        "[1]/**/",
    ],
    *[
        "[NaN]",
        "[Infinity]",
        "[01]",
        "[1.]",
        "[.5]",
        "[+1]",
        "[True]",
        "[truex]",
        "[1 2]",
    ],
    *[
        '["a\nb"]',
        '["\\x"]',
        '["\\\'"]',
        '["\\u12"]',
        "\ufeff{}",
        "{}\x0b",
        "[\u00a01]",
        "[]\x00",
    ],
]
SCALARS = {
    '{"k":"plain"}': "plain",
    '{"k":""}': "",
    '{"k":"=a=b"}': "=a=b",
    '{"k":"null"}': "null",
    '{"k":"{not an object}"}': "{not an object}",
    '{"k":"\\"q\\" \\\\ \\ud83d\\udd14\\n"}': '"q" \\ \U0001f514\n',
    '{"\\u006b":"escaped name"}': "escaped name",
    '{"k":1.50}': "1.50",
    '{"k":-1E+400}': "-1E+400",
    '{"k" : false}': "false",
    '{"k":1,"k":2}': "1",
    '{"k":null,"k":2}': None,
    '{"k":{"a":1},"k":2}': None,
    '{"k":["a"]}': None,
    '{"a":{"k":1},"b":[{"k":2}],"c":"\\"k\\":3","k":4}': "4",
    '{"K":1,"=k":2}': None,
    '[{"k":1}]': None,
    None: None,
}


def test_is_json_accepts_only_a_single_well_formed_object_or_array(spark):
    expected = (
        dict.fromkeys(WELL_FORMED, True)
        | dict.fromkeys(MALFORMED, False)
        | {None: None}
    )
    assert dict(zip(expected, evaluate(spark, is_json("text"), expected))) == expected


def test_json_scalar_preserves_original_values(spark):
    assert (
        dict(zip(SCALARS, evaluate(spark, json_scalar("text", "k"), SCALARS)))
        == SCALARS
    )


def test_json_scalar_traverses_objects_and_arrays(spark):
    actual = evaluate(
        spark, json_scalar("text", "a.b", 1, "c"), ['{"a.b":[0,{"c":2.0}]}']
    )
    assert actual == ["2.0"]
    with pytest.raises(ValueError):
        json_scalar("text", "it's")


def test_large_and_deeply_nested_documents_are_fully_parsed(spark):
    documents = [
        json.dumps(
            {"padding": '"\\é' * 100_000, "list": list(range(50_000)), "k": "end"}
        ),
        '{"deep":' + "[" * 500 + "]" * 500 + ',"k":"end"}',
        json.dumps({"k": "a\U0001f514" * 20_000}),
    ]
    assert evaluate(spark, is_json("text"), documents) == [True] * 3
    assert (
        evaluate(spark, is_json("text"), [text[:-1] for text in documents])
        == [False] * 3
    )
    actual = evaluate(spark, json_scalar("text", "k"), documents)
    assert actual == ["end", "end", "a\U0001f514" * 20_000]


OVER_PARSER_LIMITS = [
    "-" + "9" * 1001 + "." + "5" * 2000 + "e+" + "1" * 1500,
    '[{"a":' * 2500 + '"]"' + ',"k":"inner"}]' * 2500,
    json.dumps({'"[' * 30_000: 1}),
]


@pytest.mark.parametrize("value", OVER_PARSER_LIMITS, ids=["number", "depth", "name"])
def test_parser_limits_do_not_affect_validation_or_extraction(spark, value):
    valid = f'{{"large":{value},"k":"end"}}'
    invalid = [
        valid[:-1],
        valid + "]",
        valid + " x",
        valid + ",{}",
        valid[:-1] + "]",
        f"[{value} 1]",
    ]
    invalid += [
        f"[{value},{inner}]"
        for inner in ("[1}", "{1:2}", "[1,]", "01", '"\\u12"', "1[]")
    ]
    assert evaluate(spark, is_json("text"), [valid, *invalid]) == [True] + [
        False
    ] * len(invalid)
    assert evaluate(spark, json_scalar("text", "k"), [valid]) == ["end"]
    assert evaluate(spark, json_scalar("text", "absent"), [valid]) == [None]


def parse_strictly(text: str) -> dict | list | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text,
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict | list) else None


def extract_scalar(document: dict | list) -> str | None:
    value = document.get("k") if isinstance(document, dict) else None
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


FUZZ_ALPHABET = "{}[]\"'\\,:.-+0e ntk=\n\x01é"
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text(FUZZ_ALPHABET, max_size=4),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from("ka"), inner),
    max_leaves=4,
)


@st.composite
def nearly_json(draw) -> str:
    text = json.dumps(
        {"a": draw(JSON_VALUES), "k": draw(JSON_VALUES)},
        ensure_ascii=draw(st.booleans()),
    )
    pos = draw(st.integers(0, len(text)))
    return (
        text[:pos]
        + draw(st.text(FUZZ_ALPHABET, max_size=1))
        + text[pos + draw(st.integers(0, 1)) :]
    )


@settings(
    max_examples=20,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(nearly_json(), min_size=50, max_size=50))
def test_matches_python_parser_on_single_character_mutations(spark, texts):
    texts = texts + [
        text.replace('{"a"', f'{{"n":{"7" * 1001},"a"', 1) for text in texts
    ]
    parsed = {text: parse_strictly(text) for text in texts}
    valid = [text for text, document in parsed.items() if document is not None]
    assert evaluate(spark, is_json("text"), parsed) == [
        text in valid for text in parsed
    ]
    assert evaluate(spark, json_scalar("text", "k"), valid) == [
        extract_scalar(parsed[t]) for t in valid
    ]
