"""Tests for the timestamp, numeric, frame and payload column expressions."""

import json
import math
import random
import struct
from datetime import UTC, date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapeworks import schemas
from tapeworks.functions import payload_reader, payloads, times
from tapeworks.functions.frames import matches_fast_path, inspect_frame, read_frame
from tapeworks.functions.numbers import differs_by_more_than, is_positive
from tapeworks.operators.trades import join_conditions
from tapeworks.sources.landed import FEED_FRAMES
from tests.support import wire
from tests.support.odd_data import EDGE_CASE_FRAMES, make_frame_with_replacement
from tests.support.rows import assert_same_rows, read_table, timestamp, to_tuples

floats = st.floats(width=32).map(lambda value: math.nan if math.isnan(value) else value)
codes = st.none() | st.lists(st.none() | st.text(max_size=3), max_size=4)
trades = st.tuples(
    codes, st.text(max_size=70), floats, st.integers(-(2**63), 2**63 - 1), floats
)
envelopes = st.tuples(st.text(max_size=5), st.lists(trades, max_size=4))
hypothesis_settings = settings(
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@st.composite
def damaged(draw, originals, pieces):
    """Simulate corruption by replacing a random slice of a valid message."""
    original = draw(originals)
    start = draw(st.integers(0, len(original)))
    return (
        original[:start]
        + draw(pieces)
        + original[start + draw(st.sampled_from([0, 1, 2, 10_000])) :]
    )


def test_timestamps_convert_exactly_regardless_of_session_timezone(spark):
    dst_gap_ms = 1741487400123
    dst_overlap_ms = 1762047000001
    values = [
        0,
        -1,
        1001,
        1080000000001,
        2147483648002,
        dst_gap_ms,
        dst_overlap_ms,
        -12219292800001,
    ]
    values += [times.FIRST_STORABLE_MS, times.LAST_STORABLE_MS]
    result_df = spark.createDataFrame(
        [(value,) for value in values], "t bigint"
    ).select(
        times.from_millis("t"),
        times.to_millis(times.from_millis("t")),
        times.utc_date("t"),
    )
    assert to_tuples(result_df) == [
        (timestamp(value), value, timestamp(value).date()) for value in values
    ]


def test_out_of_range_timestamps_become_null(spark):
    values = [
        (times.FIRST_STORABLE_MS - 1,),
        (times.LAST_STORABLE_MS + 1,),
        (2**63 - 1,),
        (-(2**63),),
    ]
    assert (
        to_tuples(
            spark.createDataFrame(values, "t bigint").select(times.from_millis("t"))
        )
        == [(None,)] * 4
    )


def test_pre_epoch_timestamps_round_down(spark):
    result_df = spark.range(-1, 0).select(
        times.floor_to("id", times.HOUR), times.utc_date("id")
    )
    assert to_tuples(result_df) == [(-times.HOUR, date(1969, 12, 31))]


@pytest.mark.parametrize("zone", [UTC, timezone(timedelta(hours=9))])
def test_timezone_aware_datetimes_convert_to_utc(spark, zone):
    aware_ts = datetime(2025, 3, 9, 2, 30, tzinfo=UTC).astimezone(zone)
    assert to_tuples(spark.range(1).select(times.timestamp_literal(aware_ts))) == [
        (datetime(2025, 3, 9, 2, 30),)
    ]


def test_only_finite_numbers_above_zero_are_positive(spark):
    values = [
        (value,) for value in (1e-45, 3e38, 0.0, -0.0, -1.0, math.nan, math.inf, None)
    ]
    assert (
        spark.createDataFrame(values, "p float").filter(is_positive("p")).count() == 2
    )


def test_percent_change_threshold_is_exclusive(spark):
    prices_df = spark.createDataFrame(
        [(102.0,), (98.0,), (102.00001,), (97.99999,)], "p float"
    )
    result_df = prices_df.select(differs_by_more_than(F.col("p"), F.lit(100.0), 2))
    assert to_tuples(result_df) == [(False,), (False,), (True,), (True,)]


def test_join_conditions_distinguishes_null_from_empty(spark):
    conditions_df = spark.createDataFrame(
        [(None,), ([],), ([None],), (["8", None, "24"],), (["", "1"],)],
        "c array<string>",
    )
    assert to_tuples(conditions_df.select(join_conditions("c"))) == [
        (None,),
        ("",),
        ("",),
        ("8,24",),
        (",1",),
    ]


def assert_frame_parsing_matches_python(spark, texts):
    frames_df = spark.createDataFrame(
        pa.table({"seq": range(len(texts)), "frame": pa.array(texts, pa.string())})
    )
    expected = [
        (text, parsed, parsed) for text in texts for parsed in [wire.parse_frame(text)]
    ]
    fast_parse = read_frame(F.col("frame")).alias("quick")
    full_parse = inspect_frame(F.col("frame")).alias("full")
    assert repr(to_tuples(frames_df.select("frame", fast_parse, full_parse))) == repr(
        to_tuples(expected)
    )


def test_edge_case_frames_match_reference_parser(spark):
    assert_frame_parsing_matches_python(spark, EDGE_CASE_FRAMES)


def as_frame(envelope) -> str:
    message = {
        "data": [dict(zip("csptv", trade)) for trade in envelope[1]],
        "type": envelope[0],
    }
    return json.dumps(
        message, separators=(",", ":"), sort_keys=True, ensure_ascii=False
    )


frames = envelopes.map(as_frame) | st.just(make_frame_with_replacement())


@settings(hypothesis_settings, max_examples=8)
@given(
    st.lists(
        frames | damaged(frames, st.text('{}[]:,"\\ \n0.e-_N', max_size=2)),
        min_size=40,
        max_size=40,
    )
)
def test_random_frames_match_reference_parser(spark, texts):
    assert_frame_parsing_matches_python(spark, texts)


def test_single_character_edits_match_reference_parser(spark):
    frame = make_frame_with_replacement()
    replacements = ["", *'{}[]:,"\\ \t\x010.e-+_']
    mutated_frames = [
        frame[:pos] + char + frame[pos + n_deleted :]
        for pos in range(len(frame))
        for char in replacements
        for n_deleted in (0, 1)
    ]
    assert_frame_parsing_matches_python(spark, mutated_frames)


def test_large_frames_parse_without_truncation(spark):
    compact_frame = as_frame(
        (
            "trade",
            [(["1", None], 'A"B' * 5, 1.5, trade_ms, 2.0) for trade_ms in range(5_000)],
        )
    )
    long_symbol_frame = as_frame(("trade", [(None, '"\\' * 100_000, 1.5, 1, 2.0)]))
    assert_frame_parsing_matches_python(
        spark,
        [
            compact_frame,
            compact_frame + " ",
            compact_frame[:-9],
            json.dumps(compact_frame)[:-1],
            long_symbol_frame,
        ],
    )


def test_single_character_edits_with_whitespace_and_reordered_keys_match_reference_parser(
    spark,
):
    frame = ' { "type" : "x", "data" : [ {"v": 2, "t": 1, "s": "p", "c": [ null ], "p": 1.5} ] }\n'
    mutated_frames = [
        frame[:pos] + char + frame[pos + 1 :]
        for pos in range(len(frame))
        for char in ["", *'}],:"pstvc\x0b']
    ]
    assert_frame_parsing_matches_python(spark, [frame, *mutated_frames])
    assert spark.range(1).select(matches_fast_path(F.lit(frame))).first()[0]


def test_deep_nesting_and_long_keys_do_not_invalidate_frames(spark):
    long_key = "k" * 100_000
    fragments = [
        "",
        '1,"]",{"a":[]}',
        "1,",
        "01",
        "{1:2}",
        '{"a"}',
        '"a":1',
        "[}",
        "[",
        "]",
        "1 2",
    ]
    fields = [
        f'"x":{"[" * depth}{fragment}{"]" * depth}'
        for depth in (998, 999, 5_000)
        for fragment in fragments
    ]
    fields += [
        '"x":' + '{"a":' * 5_000 + "null" + "}" * 5_000,
        f'"{long_key}" : 1',
        f'"{long_key}" 1',
        f'"{long_key}":',
    ]
    texts = [
        make_frame_with_replacement(next_key, f"{field},{next_key}")
        for field in fields
        for next_key in ('"type"', '"p"')
    ]
    texts += [
        texts[-8] + "1",
        make_frame_with_replacement('["1"]', "[" * 5_000 + "]" * 5_000),
        "[" * 5_000 + "]" * 5_000,
    ]
    assert sum(wire.parse_frame(text)[0] is None for text in texts) == 16
    assert_frame_parsing_matches_python(spark, texts)


def test_unpaired_surrogates_are_invalid_strings(spark):
    high, low = chr(0xD83D), chr(0xDE00)
    surrogate_cases = [
        high,
        f"A{low}",
        high + low,
        high + high + low,
        f"{high}x{low}",
        chr(0xD7FF),
        json.dumps(high),
    ]
    texts = [
        make_frame_with_replacement(old, json.dumps(value))
        for value in surrogate_cases
        for old in ('"ABC"', '"1"', '"trade"')
    ]
    assert_frame_parsing_matches_python(
        spark, [*texts, make_frame_with_replacement('"p"', r'"\ud800":"\udc00","p"')]
    )


def test_most_sample_frames_use_fast_path(spark, sample_dir):
    frames_df = spark.read.parquet(f"{sample_dir}/feed_frames.parquet")
    assert (
        frames_df.filter(matches_fast_path(F.col("frame"))).count()
        > 0.8 * frames_df.count()
    )


_ENCODED_SUFFIX_HEX = "084141504c 0000c03f 80d08fa59863 00000040 00 0a7472616465"
GOLDEN_ENCODINGS = [
    ([], "00 0a7472616465"),
    ([(None, "AAPL", 1.5, 1704067200000, 2.0)], f"02 02 {_ENCODED_SUFFIX_HEX}"),
    ([([], "AAPL", 1.5, 1704067200000, 2.0)], f"02 00 00 {_ENCODED_SUFFIX_HEX}"),
    (
        [(["8", None, "24"], "AAPL", 1.5, 1704067200000, 2.0)],
        f"02 00 06 020238 00 02043234 00 {_ENCODED_SUFFIX_HEX}",
    ),
]


def test_payload_bytes_match_avro_spec(spark):
    rows = [
        (data, bytes.fromhex(payload_hex)) for data, payload_hex in GOLDEN_ENCODINGS
    ]
    result_df = spark.createDataFrame(
        rows, f"data {schemas.WIRE_TRADES}, value binary"
    ).select(
        payloads.encode_payload(F.col("data"), F.lit("trade")),
        payloads.decode_payload(F.col("value")),
    )
    assert_same_rows(result_df, [(value, ("trade", data)) for data, value in rows])


# Synthetic corrupt payloads.
@pytest.mark.parametrize(
    "text",
    [
        pytest.param("", id="empty"),
        pytest.param("02 02 084141", id="cut off"),
        pytest.param(f"02 04 {_ENCODED_SUFFIX_HEX}", id="unknown branch of the list"),
        pytest.param(
            f"02 00 02 01 00 {_ENCODED_SUFFIX_HEX}", id="unknown branch of a code"
        ),
        pytest.param("00 01", id="negative length"),
        pytest.param("00 06eda080", id="surrogate in text"),
        pytest.param("feffffffffffffffff01", id="huge count"),
        pytest.param(
            "02 02 00 00000000 ffffffffffffffffff02 00000000 00 00",
            id="time wider than 64 bits",
        ),
    ],
)
def test_corrupt_payload_decodes_to_null_without_affecting_other_rows(text):
    data, valid_hex = GOLDEN_ENCODINGS[-1]
    values = pa.array(
        [bytes.fromhex(valid_hex), bytes.fromhex(text), bytes.fromhex(valid_hex)]
    )
    assert to_tuples(payloads._decode_batch(values).to_pylist()) == to_tuples(
        [("trade", data), None, ("trade", data)]
    )


def test_encoding_canonicalizes_nan():
    noncanonical_payload = bytes.fromhex(GOLDEN_ENCODINGS[1][1]).replace(
        struct.pack("<f", 1.5), bytes.fromhex("0100c0ff")
    )
    msg_type, data = payloads._decode_batch(pa.array([noncanonical_payload])).flatten()
    assert (
        bytes.fromhex("0000c07f") in payloads._encode_batch(data, msg_type)[0].as_py()
    )


encodings = st.builds(
    lambda envelope, *block_options: wire.encode(*envelope, *block_options),
    envelopes,
    st.integers(0, 2),
    st.booleans(),
)


@settings(hypothesis_settings, max_examples=200)
@given(
    st.lists(
        st.none() | encodings | damaged(encodings, st.binary(max_size=3)), max_size=8
    )
)
def test_batch_decode_and_encode_match_reference(values):
    expected = [wire.decode(value) for value in values[1:]]
    decoded = payloads._decode_batch(pa.array(values, pa.binary())[1:])
    assert repr(to_tuples(decoded.to_pylist())) == repr(to_tuples(expected))

    msg_type, data = decoded[1:].flatten()
    encoded = payloads._encode_batch(data, msg_type).to_pylist()
    assert repr([wire.decode(value) for value in encoded]) == repr(expected[1:])


def test_vectorized_decode_rarely_falls_back_and_matches_reference(
    sample_dir, monkeypatch
):
    values = [row["msg_value"] for row in read_table(sample_dir, "topic_records")]
    fallback_calls = []
    decode_one = payload_reader._decode_one
    monkeypatch.setattr(
        payload_reader,
        "_decode_one",
        lambda value: fallback_calls.append(value) or decode_one(value),
    )
    payloads._decode_batch(pa.array(values))
    assert len(fallback_calls) < 0.1 * len(values)

    # Simulate corruption by replacing one byte of each payload.
    rng = random.Random(1)
    mutation_targets = [
        (value, rng.randrange(len(value))) for value in values * 5 if value
    ]
    values += [
        value[:pos] + bytes([rng.choice([0, 1, 2, 4, 0x80, 0xFF])]) + value[pos + 1 :]
        for value, pos in mutation_targets
    ]
    decoded = to_tuples(payloads._decode_batch(pa.array(values)).to_pylist())
    assert list(map(repr, decoded)) == list(
        map(repr, to_tuples([wire.decode(value) for value in values]))
    )


@settings(hypothesis_settings, max_examples=50)
@given(encodings)
def test_encoding_matches_java_avro_library(spark, value):
    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(payloads.AVRO_SCHEMA)
    output = spark._jvm.java.io.ByteArrayOutputStream()
    datum = avro.generic.GenericDatumReader(schema).read(
        None, avro.io.DecoderFactory.get().binaryDecoder(value, None)
    )
    avro.generic.GenericDatumWriter(schema).write(
        datum, avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
    )

    msg_type, data = payloads._decode_batch(pa.array([value])).flatten()
    assert payloads._encode_batch(data, msg_type).to_pylist() == [
        bytes(output.toByteArray())
    ]
