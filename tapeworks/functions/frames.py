"""Validate the feed's JSON frames and parse them into envelopes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeworks import schemas
from tapeworks.functions import strict_json
from tapeworks.functions.arrays import let
from tapeworks.functions.numbers import overflows_float32
from tapeworks.functions.strict_json import WHITESPACE, VALID_STRING

# The digit limits keep prices and volumes within float32 range, and timestamps within int64 range.
_AMOUNT = r"-?(?:0|[1-9]\d{0,20}+)(?:\.\d{1,40}+)?+(?:[eE]-\d{1,3}+)?+"
_MILLIS = r"-?(?:0|[1-9]\d{0,17}+)"


def _build_frame_pattern(ws: str, any_order: bool) -> str:
    """Build a regex that matches only valid frames with known keys and whitespace pattern ``ws`` between tokens."""
    comma = f"{ws},{ws}"

    def comma_separated(item: str) -> str:
        return f"{ws}(?:{item}(?:{comma}{item})*+)?+{ws}"

    def member(key: str, value: str) -> str:
        return f'"{key}"{ws}:{ws}{value}'

    codes = member("c", rf"(?:null|\[{comma_separated(f'(?:{VALID_STRING}|null)')}\])")
    required = [
        member("p", _AMOUNT),
        member("s", VALID_STRING),
        member("t", _MILLIS),
        member("v", _AMOUNT),
    ]
    fields = f"(?:{codes},)?+" + ",".join(required)
    if any_order:
        required_lookaheads = "".join(
            f'(?=(?:[^"}}]++|(?!{member(key, "")}){VALID_STRING})*+")' for key in "pstv"
        )
        fields = required_lookaheads + comma_separated(
            f"(?:{'|'.join([codes, *required])})"
        )
    data = member("data", r"\[" + comma_separated(rf"\{{{fields}\}}") + r"\]")
    msg_type = member("type", VALID_STRING)
    members = (
        f"(?:{data}{comma}{msg_type}|{msg_type}{comma}{data})"
        if any_order
        else f"{data},{msg_type}"
    )
    return rf"\A{ws}\{{{ws}{members}{ws}\}}{ws}\z"


# The feed sends nearly every frame in one compact layout, which is the fastest to match.
_COMPACT_FRAME = _build_frame_pattern("", any_order=False)
_SPACED_FRAME = _build_frame_pattern(WHITESPACE, any_order=True)


def matches_fast_path(frame: Column) -> Column:
    """Run a cheap regex check that accepts most valid frames and no invalid ones. Never returns null."""
    return F.coalesce(
        frame.rlike(_COMPACT_FRAME) | frame.rlike(_SPACED_FRAME), F.lit(False)
    )


def first_token(frame: Column) -> Column:
    """Return the first token delimited by Unicode whitespace, or an empty string for a blank frame."""
    return F.regexp_extract(frame, r"\P{IsWhite_Space}++", 0)


def _is_invalid_trade(trade: Column) -> Column:
    is_incomplete = (
        trade["s"].isNull()
        | trade["p"].isNull()
        | trade["t"].isNull()
        | trade["v"].isNull()
    )
    return is_incomplete | overflows_float32(trade["p"]) | overflows_float32(trade["v"])


def envelope_rejection_reason(data: Column, msg_type: Column) -> Column:
    """Return why an envelope violates the wire format, or null if it is valid. Any invalid trade rejects it."""
    return (
        F.when(data.isNull(), "missing_data")
        .when(msg_type.isNull(), "missing_type")
        .when(F.exists(data, _is_invalid_trade), "bad_trade")
    )


def _parse_trade(members: Column) -> Column:
    """Parse a trade, nulling fields of the wrong JSON type. Codes are nullable, so mistyped codes null the trade."""

    def build_trade(codes: Column) -> Column:
        has_valid_codes = members["c"].isNull() | F.forall(
            codes, lambda code: code.isNull() | strict_json.string_of(code).isNotNull()
        )
        trade = F.struct(
            F.transform(codes, strict_json.string_of).alias("c"),
            strict_json.string_of(members["s"]).alias("s"),
            strict_json.as_double(members["p"]).alias("p"),
            strict_json.as_long(members["t"]).alias("t"),
            strict_json.as_double(members["v"]).alias("v"),
        )
        return F.when(has_valid_codes, trade)

    return let(strict_json.array_elements(members["c"]), build_trade)


def _validation_result(reason: Column, msg_type: Column, data: Column) -> Column:
    return F.struct(
        reason.cast("string").alias("reason"),
        msg_type.cast("string").alias("msg_type"),
        F.when(reason.isNull(), data).cast(schemas.WIRE_TRADES).alias("msg_data"),
    )


def _validate_members(members: Column) -> Column:
    msg_type = strict_json.string_of(members["type"])
    trades = F.transform(
        strict_json.array_elements(members["data"]),
        lambda element: let(
            strict_json.object_fields(element, "c", "s", "p", "t", "v"), _parse_trade
        ),
    )
    return let(
        trades,
        lambda data: let(
            envelope_rejection_reason(data, msg_type),
            lambda reason: _validation_result(reason, msg_type, data),
        ),
    )


def inspect_frame(frame: Column) -> Column:
    """Parse a frame on the slow path, validating every field. Returns the same result as ``parse_frame``."""
    result = strict_json.if_well_formed(
        frame,
        lambda value: let(
            strict_json.object_fields(value, "data", "type"), _validate_members
        ),
    )
    return F.coalesce(
        result, _validation_result(F.lit("malformed_json"), F.lit(None), F.lit(None))
    )


def read_frame(frame: Column) -> Column:
    """Parse a frame's text into a struct of ``reason``, ``msg_type`` and ``msg_data``.

    ``reason`` is null for a valid frame, otherwise the first failed check of 'malformed_json', 'missing_data',
    'missing_type' and 'bad_trade'. ``msg_data`` is null unless the frame is valid, while ``msg_type`` is
    set for any well-formed object with a string ``type``, such as a ping.
    """
    fast_path_result = let(
        F.from_json(
            frame,
            f"data {schemas.PARSED_TRADES}, type string",
            strict_json.PARSER_OPTIONS,
        ),
        lambda parsed: _validation_result(F.lit(None), parsed["type"], parsed["data"]),
    )
    return F.when(matches_fast_path(frame), fast_path_result).otherwise(
        inspect_frame(frame)
    )
