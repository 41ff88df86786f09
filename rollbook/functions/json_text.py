"""Strict JSON (RFC 8259) validation and extraction for string columns.

Spark's JSON functions are lenient: they accept single quotes, ignore trailing text, rewrite
``1.50`` as ``1.5`` and return nested objects as strings. However, they reject very long numbers,
very long keys and deep nesting. These expressions fix both problems while still using Spark's
parser: a long input that it rejects is rewritten to fit the parser's limits and parsed again.

The functions take column names. The expressions are slow to build, so they are cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers make Java match iteratively, avoiding a stack overflow on long documents.
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRICTLY_QUOTED_CONTAINER = rf"""\A[ \t\n\r]*+[\[{{](?:[^"']++|"{_STRING_BODY}")*+\z"""
_SCALAR_TOKEN = rf'"({_STRING_BODY})"|(-?[0-9][0-9.eE+-]*+|true|false)|(null)'
_STRING_OR_DIGITS = rf'("){_STRING_BODY}"|([0-9]{{2}})[0-9]++'
_LONG_NAME_OR_STRING = rf'"(?:(?:[^"\\]|\\.){{10000,}}+(?="\s*+:)|({_STRING_BODY}))"'
_BRACKET_SEGMENT = rf'[\[\]{{}}](?:[^"\[\]{{}}]++|"{_STRING_BODY}")*+'

# Inputs up to this size cannot exceed any parser limit.
_MAX_SAFE_BYTES = 1000


@cache
def is_json(text: str) -> Column:
    """Check that the text is exactly one JSON object or array, of any size and depth.

    The text is parsed wrapped in an array and wrapped in an object. Trailing text can go undetected
    by closing one wrapper early, but it cannot close both. Null input returns null.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)
    in_object = F.json_array_length(
        F.concat(F.lit('[{"":'), text, F.lit("}]"))
    ).eqNullSafe(1)
    skeleton = F.regexp_replace(text, _STRING_OR_DIGITS, "$1$1$2")
    parses = (in_array & in_object) | (
        _may_exceed_limits(text) & _parses_when_flattened(skeleton)
    )
    return F.when(
        F.isnotnull(text), F.rlike(text, F.lit(_STRICTLY_QUOTED_CONTAINER)) & parses
    )


@cache
def json_scalar(document: str, *path: str | int) -> Column:
    """Extract the scalar at ``path`` (object keys and array indices) from a valid JSON document.

    Strings are unescaped; numbers and booleans are returned exactly as written. Objects, arrays,
    JSON null and missing keys return null. For duplicate keys, the first occurrence is used.

    Before parsing, every scalar and key is rewritten as a string prefixed with ``=``, and null as a
    string without that prefix. This stops Spark from reformatting numbers or skipping nulls, and
    the prefix distinguishes scalars from serialized containers.
    """
    marked = F.regexp_replace(document, _SCALAR_TOKEN, '"$3=$1$2"')
    pruned = _truncate_to_depth(
        F.regexp_replace(marked, _LONG_NAME_OR_STRING, '"$1"'), len(path)
    )
    json_path = "$" + "".join(_path_step(step) for step in path)
    fallback = F.when(
        _may_exceed_limits(document), F.get_json_object(pruned, json_path)
    )
    return F.get(
        F.split(F.coalesce(F.get_json_object(marked, json_path), fallback), r"\A=", 2),
        1,
    )


def _path_step(step: str | int) -> str:
    if isinstance(step, int):
        return f"[{step}]"
    if "'" in step or "?" in step:
        raise ValueError(f"Spark's JSON paths cannot name the property {step!r}")
    return f"['={step}']"


def _may_exceed_limits(text: str) -> Column:
    return F.octet_length(text) > _MAX_SAFE_BYTES


def _parses_when_flattened(text: Column) -> Column:
    """Check that all containers parse as a flat list, with 0 in place of each nested container."""

    def split_by_depth(seg: Column) -> Column:
        """Assign a closing bracket to its own container and the text after it to the parent."""
        bracket = F.left(seg["text"], F.lit(1))
        rest = F.substr(seg["text"], F.lit(2))
        is_opening = bracket.isin("[", "{")
        depth = seg["depth"]
        position = seg["position"]
        inner = F.when(is_opening, "").otherwise(F.concat(bracket, F.lit(",")))
        outer = F.when(is_opening, seg["text"]).when(
            depth > 0, F.concat(F.lit(" 0 "), rest)
        )
        levels = ((depth + 1, inner), (depth, outer))
        return F.array(
            *[F.struct(d.alias("depth"), position, t.alias("text")) for d, t in levels]
        )

    def is_valid(segments: Column) -> Column:
        top_level = F.filter(segments, lambda seg: seg["depth"] <= 0)
        last = F.try_element_at(segments, F.lit(-1))
        has_single_root = (top_level == F.array(last)) & last["text"].rlike(
            r"\A.[ \t\n\r]*\z"
        )
        flat = F.array_join(
            F.sort_array(F.flatten(F.transform(segments, split_by_depth)))["text"], ""
        )
        return (
            has_single_root
            & F.json_array_length(F.format_string("[%s0]", flat)).isNotNull()
        )

    return F.exists(F.array(_split_at_brackets(text)), is_valid)


def _truncate_to_depth(text: Column, max_depth: int) -> Column:
    """Empty the containers nested deeper than ``max_depth`` in a valid JSON string."""

    def truncate_segment(seg: Column) -> Column:
        opening_bracket = F.regexp_extract(seg["text"], r"\A[\[{]", 0)
        shallow_text = F.when(seg["depth"] <= max_depth, seg["text"])
        return shallow_text.when(seg["depth"] == max_depth + 1, opening_bracket)

    return F.array_join(F.transform(_split_at_brackets(text), truncate_segment), "")


def _split_at_brackets(text: Column) -> Column:
    """Return each bracket's ``position``, ``text`` up to the next bracket, and resulting ``depth``.

    Depth is derived from the bracket's index among all brackets and its index among the opening or
    closing ones.
    """

    def add_depths(segments: Column, brackets: str, sign: int) -> Column:
        matching = F.filter(
            segments, lambda seg: F.left(seg["text"], F.lit(1)).isin(*brackets)
        )
        return F.transform(
            matching,
            lambda seg, n: seg.withField("depth", sign * (2 * n + 1 - seg["position"])),
        )

    def sort_with_depths(segments: Column) -> Column:
        return F.sort_array(
            F.concat(add_depths(segments, "[{", 1), add_depths(segments, "]}", -1))
        )

    texts = F.regexp_extract_all(text, F.lit(_BRACKET_SEGMENT), 0)
    indexed = F.transform(
        texts, lambda part, n: F.struct(n.alias("position"), part.alias("text"))
    )
    return F.transform(F.array(indexed), sort_with_depths)[0]
