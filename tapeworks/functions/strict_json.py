"""Strict JSON inspection with built-in functions only.

``from_json`` is lenient: it ignores trailing text, takes single quotes, and reads ``7`` and ``"7"`` into a
string field alike. These helpers close the gaps. A regular expression checks the tokens, and a mark is put
at the start of every string and key. Parts of the *marked* text can then be read as strings, and their
first character tells their JSON type.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeworks.functions.arrays import let, running

STRING_MARKER = "_"
# Stands before the mark of a string that escapes half a surrogate pair, and so is not Unicode text.
_LONE_SURROGATE_MARKER = "u"
# Stands, with the number of a token, for a key that is too long for the parser.
_LONG_KEY_MARKER = "#"

# Numbers and strings may have any length. `_within_limits` deals with the parser's limits on depth and keys.
PARSER_OPTIONS = dict.fromkeys(("maxNumLen", "maxStringLen"), str(2**31 - 1))
_SAFE_LENGTH = 1_000
_MAX_PARSE_DEPTH = 8

# Possessive quantifiers keep matching linear, and free of recursion, on messages of any length.
WHITESPACE = r"[ \t\r\n]*+"
_PLAIN_OR_SIMPLE_ESCAPE = r'[^"\\\x00-\x1f]++|\\["\\/bfnrt]'
_VALID_UNICODE_ESCAPE = r"\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_VALID_STRING_BODY = f"(?:{_PLAIN_OR_SIMPLE_ESCAPE}|{_VALID_UNICODE_ESCAPE})*+"
_STRING_BODY = rf"(?:{_PLAIN_OR_SIMPLE_ESCAPE}|\\u[0-9a-fA-F]{{4}})*+"
VALID_STRING = f'"{_VALID_STRING_BODY}"'
_SCALAR = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity|true|false|null"
)
_ONLY_TOKENS = rf'\A(?:[ \t\r\n\[\]{{}}:,]++|"{_STRING_BODY}"|{_SCALAR})*+\z'
_TOKEN = rf'[\[\]{{}}:,]|"{_STRING_BODY}"(?:{WHITESPACE}:)?+|{_SCALAR}'
# One value, then lists and objects of values and keys.
_FLAT_LEVELS = r"\Av(?:\[(?:v(?:,v)*+)?+\]|\{(?:kv(?:,kv)*+)?+\})*+\z"


def _parse(value: Column, opening: str, schema: str) -> Column:
    return F.from_json(F.when(value.startswith(opening), value), schema, PARSER_OPTIONS)


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(
        text,
        rf'"({_VALID_STRING_BODY}(?:\\({_LONE_SURROGATE_MARKER}){_STRING_BODY})?+)"',
        f'"$2{STRING_MARKER}$1"',
    )


def _tokenize(text: Column) -> Column:
    """The tokens of a text, where a key includes its colon."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _prune_to_parser_limits(tokens: Column) -> Column:
    """The text of the tokens without deep values and long keys, or null unless they are exactly one value.

    Sorted by depth, and with a value in place of each list or object, the tokens of any nesting become a row of
    flat lists and objects. A regular expression can check those.
    """

    def is_key(token: Column) -> Column:
        return token.startswith('"') & token.endswith(":")

    def shorten(depths: Column) -> Column:
        def outline(token: Column, i: Column) -> Column:
            kind = (
                F.when(is_key(token), "k")
                .when(token.isin(*"]}:,"), token)
                .otherwise("v")
            )
            outer = F.struct(depths[i], i, kind.alias("kind"))
            inner = F.struct(depths[i + 1], i, token.alias("kind"))
            return F.when(depths[i + 1] > depths[i], F.array(outer, inner)).otherwise(
                F.array(outer)
            )

        def kept(token: Column, i: Column) -> Column:
            is_long = is_key(token) & (F.length(token) > _SAFE_LENGTH)
            short = F.when(
                is_long, F.format_string(f'"{_LONG_KEY_MARKER}%d":', i)
            ).otherwise(token)
            return F.when(F.least(depths[i], depths[i + 1]) < _MAX_PARSE_DEPTH, short)

        levels = F.array_join(
            F.sort_array(F.flatten(F.transform(tokens, outline)))["kind"], ""
        )
        return F.when(
            levels.rlike(_FLAT_LEVELS), F.array_join(F.transform(tokens, kept), "")
        )

    steps = F.transform(
        tokens,
        lambda token: token.isin(*"[{").cast("int") - token.isin(*"]}").cast("int"),
    )
    return let(running(steps, operator.add), shorten)


def if_well_formed(text: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of the marked value if ``text`` is exactly one JSON value, of any depth, else null.

    Bare ``NaN`` and ``Infinity`` count as numbers. The text is parsed as the first element of a list that
    ends in an unmarked string, which no message can forge, so trailing text cannot go unnoticed.
    """

    def wrapped(marked: Column) -> Column:
        pair = array_elements(F.concat(F.lit("["), marked, F.lit(',"end"]')))
        return let(pair, lambda parts: F.when(F.get(parts, 1) == "end", parts))

    def parsed(marked: Column) -> Column:
        second_try = wrapped(let(_tokenize(marked), _prune_to_parser_limits))
        return F.coalesce(
            wrapped(marked), F.when(F.length(marked) > _SAFE_LENGTH, second_try)
        )

    pair = let(F.when(text.rlike(_ONLY_TOKENS), _mark_strings(text)), parsed)
    return let(
        pair, lambda parts: F.when(parts.isNotNull(), let(F.get(parts, 0), body))
    )


def type_of(value: Column) -> Column:
    """'null', 'string', 'object', 'array', 'boolean' or 'number', for a marked value."""
    return (
        F.when(value.isNull(), "null")
        .when(
            value.startswith(STRING_MARKER) | value.startswith(_LONE_SURROGATE_MARKER),
            "string",
        )
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def string_of(value: Column) -> Column:
    """The text of a marked string, or null for a broken string or any other type."""
    return F.when(
        value.startswith(STRING_MARKER), F.substr(value, F.lit(len(STRING_MARKER) + 1))
    )


def as_double(value: Column) -> Column:
    """A marked number as a double, or null for any other type."""
    return value.try_cast("double")


def as_long(value: Column) -> Column:
    """A marked 64-bit integer written without fraction or exponent, or null for anything else."""
    return value.try_cast("bigint")


def array_elements(value: Column) -> Column:
    """The marked elements of a list, or null for any other type."""
    return _parse(value, "[", "array<string>")


def object_fields(value: Column, *names: str) -> Column:
    """A struct of an object's marked members by name. A repeated key counts by its last value."""
    marked = ", ".join(f"{STRING_MARKER}{name} string" for name in names)
    plain = ", ".join(f"{name}: string" for name in names)
    return _parse(value, "{", marked).cast(f"struct<{plain}>")


def _key_name(key: Column, text: Column) -> Column:
    token = F.get(_tokenize(text), F.substr(key, F.lit(2)).cast("int"))
    long_key = F.get(
        array_elements(F.concat(F.lit("["), F.rtrim(token, F.lit(":")), F.lit("]"))), 0
    )
    return F.when(key.startswith(_LONG_KEY_MARKER), long_key).otherwise(
        F.substr(key, F.instr(key, STRING_MARKER) + 1)
    )


def member_types(value: Column, text: Column) -> Column:
    """``(key_name, json_type)`` for each key of an object that is part of ``text``, or null for any other type."""

    def last_of_each_key(backwards: Column) -> Column:
        def describe(key: Column) -> Column:
            last = F.element_at(
                backwards["value"], F.array_position(backwards["key"], key).cast("int")
            )
            return F.struct(
                _key_name(key, text).alias("key_name"),
                let(last, type_of).alias("json_type"),
            )

        return F.transform(F.array_distinct(backwards["key"]), describe)

    parsed = _parse(value, "{", "map<string,string>")
    return let(F.reverse(F.map_entries(parsed)), last_of_each_key)
