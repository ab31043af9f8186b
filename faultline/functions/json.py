"""JSON text classification and open-key-set maps.

Spark's JSON parser stops after the first value, so ``{"a":1} xyz`` parses.  A
file is one JSON value exactly when wrapping it in brackets gives a one-element
array: truncation, trailing text and two concatenated values all fail that test.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType

from faultline.schemas import TEXT_MAP

# Kinds of file content, in the order they are checked.
EMPTY = "empty"
MALFORMED = "malformed_json"
OBJECT = "object"
ARRAY = "array"
SCALAR = "scalar"


#: Only text that is JSON by its standard is read as such.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(text: Column) -> Column:
    """Empty or only white space."""
    return text.rlike(r"^\s*$")


def with_sentinel(text: Column, sentinel: str) -> Column:
    """``[text,<sentinel>]``: the text as the first element of a two-element array.

    Spark's parser stops after the first complete value, so ``[text]`` alone
    accepts trailing text that starts with ``]`` (it closes the wrapper early).
    With a sentinel after the text, a clean value always gives exactly two
    elements; an early close loses the sentinel, other trailing text adds an
    element or fails to parse.
    """
    return F.concat(F.lit("["), text, F.lit("," + sentinel + "]"))


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one syntactically valid JSON value."""
    return F.coalesce(F.size(F.from_json(with_sentinel(text, "0"), "array<string>", STRICT)) == 2, F.lit(False))


def first_char(text: Column) -> Column:
    """First character after leading white space."""
    return F.regexp_extract(text, r"^\s*(\S)", 1)


# A noncharacter, which text meant for exchange never holds.
_NUMBER_MARK = "\ufdd0"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE+-])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?![0-9.eE+-]|\s*+:)"
_NEXT_NUMBER = rf'(?s)\G((?:[^"0-9-]++|{_STRING}|{_SHORT_INTEGER})*+)({_NUMBER})'


def mark_numbers(text: Column) -> Column:
    """JSON text in which numbers that a parser would respell are marked strings.

    Spark reads ``1.50`` as ``1.5`` and cuts long numbers when it captures them as text.  Strings
    are kept as written, so such numbers pass through a parse as strings; :func:`spelled`
    turns what comes out back.  Integers of up to 18 digits stay numbers.  Text that is no
    JSON stays invalid.
    """
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')


def spelled(text: Column) -> Column:
    """Text captured from :func:`mark_numbers` output, with its numbers as first written."""
    nested = F.regexp_replace(text, f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return F.when(text.contains(_NUMBER_MARK), F.replace(nested, F.lit(_NUMBER_MARK), F.lit(""))).otherwise(text)


def object_elements(text: Column) -> Column:
    """JSON texts of the object elements of a top-level array, in order; null if it is malformed.

    A text element may itself look like an object, so the elements' types decide.  Objects
    with a repeated key have no type here and are known by their first character.
    """
    wrapped = with_sentinel(text, "[]")
    typed = F.from_json(wrapped, "array<array<variant>>", STRICT)

    def objects(texts: Column) -> Column:
        pairs = F.arrays_zip(F.get(texts, 0).alias("text"), F.get(typed, 0).alias("value"))
        found = F.filter(
            pairs,
            lambda e: e["text"].startswith("{")
            & F.coalesce(F.schema_of_variant(e["value"]).startswith("OBJECT"), F.lit(True)),
        )
        return F.when(F.size(texts) == 2, F.transform(found, lambda e: e["text"]))

    # Bound to a variable, the parse is written once and runs once.
    return F.get(F.transform(F.array(F.from_json(wrapped, "array<array<string>>", STRICT)), objects), 0)


def texts_under(json_text: Column, key: str) -> Column:
    """The text values that a JSON text has under ``key``, at any depth and in order.

    Inside a text value every quote follows a backslash, so only a key can match.
    """
    # Any letter of the key may be written as an escape.
    letters = "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in key)
    found = F.regexp_extract_all(json_text, F.lit(rf'(?s)(?<!\\)"{letters}"\s*+:\s*+({_STRING})'))
    return F.from_json(F.concat(F.lit("["), F.array_join(found, ","), F.lit("]")), "array<string>")


def text_map(json_text: Column) -> Column:
    """Open key set as ``map<string,string>``; non-objects (``[]``, text, numbers) give null.

    Keys keep their spelling (``Accept`` and ``accept`` stay apart); string values
    come as-is, numbers and literals as their JSON text, nested values as compact JSON.
    Numbers keep all their digits if the text comes from :func:`mark_numbers`.
    """
    both = F.struct(
        F.from_json(json_text, TEXT_MAP).alias("texts"), F.from_json(json_text, "map<string,variant>").alias("typed")
    )

    def values(maps: Column) -> Column:
        def value(key: Column, text: Column) -> Column:
            # A text may look like a nested value; then its type decides.
            kind = F.schema_of_variant(F.try_element_at(maps["typed"], key))
            nested = F.substring(text, 1, 1).isin("{", "[") & F.coalesce(kind != "STRING", F.lit(True))
            return F.when(nested, nested_text(text)).otherwise(spelled(text))

        return F.transform_values(maps["texts"], value)

    # Bound to a variable, the two parses run once for all values.
    return F.when(first_char(json_text) == "{", F.get(F.transform(F.array(both), values), 0))


# Spark writes characters outside the Basic Multilingual Plane (emoji) as
# surrogate-pair escapes when it captures a nested value as text.
_SURROGATE_PAIR = r"\\u([dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})"


def unescape_surrogates(text: Column) -> Column:
    """Replace ``\\uD83D\\uDD25``-style escape pairs in captured JSON text by the character."""
    parts = F.split(text, _SURROGATE_PAIR)
    pairs = F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR), 0)
    chars = F.transform(
        pairs, lambda p: F.decode(F.unhex(F.concat(F.substring(p, 3, 4), F.substring(p, 9, 4))), "UTF-16BE")
    )
    joined = F.aggregate(
        F.sequence(F.lit(0), F.size(chars) - 1),
        parts.getItem(0),
        lambda acc, i: F.concat(acc, F.get(chars, i), F.get(parts, i + 1)),
    )
    return F.when(text.contains("\\u"), F.when(F.size(chars) > 0, joined).otherwise(text)).otherwise(text)


def nested_text(json_text: Column) -> Column:
    """A nested value captured as JSON text, with characters and numbers written as themselves."""
    return spelled(unescape_surrogates(json_text))


def parse_object(text: Column, schema) -> Column:
    """``text`` parsed as ``schema`` when it is exactly one JSON object, else null.

    Same single-pass check as for error files: one tokenisation both validates
    (two elements with the sentinel) and extracts the typed struct.
    """
    parsed = F.from_json(with_sentinel(text, "{}"), ArrayType(schema), STRICT)
    return F.when((first_char(text) == "{") & (F.size(parsed) == 2), F.get(parsed, 0))
