"""A small test dataset with a high density of edge cases. All data is synthetic, including the corrupt records."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tapeworks.functions.times import (
    DAY,
    FIRST_STORABLE_MS,
    HOUR,
    LAST_STORABLE_MS,
    MINUTE,
    SECOND,
)
from tests.support import wire
from tests.support.rows import create_arrow_table, timestamp

START_MS = 1_740_960_000_000  # 2025-03-03 00:00 UTC
HOT_SYMBOL = "KORVQ:QKYQDQUM"
SYMBOLS = [
    HOT_SYMBOL,
    "abc",
    "ABC",
    "ABC ",
    "",
    "007",
    "ZÉ",
    "ZÉ",
    "Ｚ",
    "\U0001fa99",
    'Q"\\/\n',
    "L" * 200,
]
CONDITION_CODES = [
    None,
    None,
    [],
    [None],
    ["1"],
    ["1", "12"],
    ["", "3"],
    ["7", None, "7"],
    ["a,b"],
    ["c"] * 70,
]
EDGE_CASE_NUMBERS = [0.0, -0.0, -3.5, math.nan, math.inf, -math.inf]
EDGE_CASE_TIMESTAMPS = [
    *(0, -1, START_MS // 1000, FIRST_STORABLE_MS + HOUR, LAST_STORABLE_MS),
    *(
        LAST_STORABLE_MS + 1,
        FIRST_STORABLE_MS - 1,
        START_MS * 1000,
        2**63 - 1,
        -(2**63),
    ),
]
# Activity clusters around hour and day boundaries, on the dates used by the default query parameters,
# and in the New York daylight saving time (DST) gap.
BURST_TIMESTAMPS = [
    START_MS + hours * HOUR for hours in (1, 60, 72, 114, 120, 146, 147, 168, 216, 228)
]

_TRADE_JSON = '{"c":["1"],"p":1.5,"s":"ABC","t":1741000000000,"v":2}'


def make_frame_with_replacement(old: str = "", new: str = "") -> str:
    """Build a valid single-trade frame, then replace ``old`` with ``new`` in its JSON text."""
    return f'{{"data":[{_TRADE_JSON}],"type":"trade"}}'.replace(old, new)


EDGE_CASE_FRAMES = [
    *(
        None,
        "",
        " \n",
        "null",
        "7",
        "NaN",
        "true",
        '"text"',
        "[]",
        "{}",
        "not json",
        '"',
        "]",
        "1,2",
    ),
    *(
        '{"type":"ping"}',
        '{"type":"ping","data":[]}',
        '{"type":"ping","type":1}',
        '{"type":"p\\u0069ng"}',
    ),
    *(
        '{"data":[],"type":""}',
        '{"data":null,"type":"x"}',
        '{"data":"[]","type":"x"}',
        '{"data":[]}',
    ),
    *(
        f'{{"data":{_TRADE_JSON},"type":"x"}}',
        f"[{make_frame_with_replacement()}]",
        json.dumps(make_frame_with_replacement()),
    ),
    *(
        make_frame_with_replacement() + suffix
        for suffix in (
            "",
            " \r\n\t",
            " x",
            "x",
            "}",
            "]",
            ',"end"]',
            ",1",
            " ",
            "\x1c",
            "{}",
        )
    ),
    *(
        prefix + make_frame_with_replacement()
        for prefix in (" \n", "﻿", " ", "\x0b", "//\n")
    ),
    make_frame_with_replacement()[:-1],
    make_frame_with_replacement('"', "'"),
    *(
        make_frame_with_replacement('"trade"', value)
        for value in ("null", "7", '["trade"]', '"ping"', '"_"', '"end"', "trade")
    ),
    *(
        make_frame_with_replacement("1.5", number)
        for number in (
            *(
                "NaN",
                "Infinity",
                "-Infinity",
                "-NaN",
                "+Infinity",
                "INF",
                "-INF",
                "nan",
                '"NaN"',
                '"1.5"',
            ),
            *(
                "-0.0",
                "0",
                "1E3",
                "1e-60",
                "1e400",
                "3.4028235e38",
                "3.4028236e38",
                "-1e39",
                "1" + "0" * 39,
            ),
            *(
                "16777217",
                "1.00000005960464477539062500001",
                "01",
                "+1",
                ".5",
                "1.",
                "0x1",
                "1d",
                "1_0",
            ),
            *("null", "true", "[1]", "{}", "-0", "-0e0", "1." + "5" * 1_500),
        )
    ),
    *(
        make_frame_with_replacement("1741000000000", number)
        for number in (
            str(2**63 - 1),
            str(2**63),
            str(-(2**63)),
            "-1",
            "1.0",
            "1e3",
            '"1"',
            "NaN",
            "false",
        )
    ),
    *(
        make_frame_with_replacement('"ABC"', value)
        for value in (
            '"A B"',
            '"A B"',
            '"A\\tB"',
            '"A\tB"',
            '"\\ud83e\\ude99"',
            '"\\x41"',
            '"\\u00"',
            '""',
        )
    ),
    *(
        make_frame_with_replacement('"ABC"', value)
        for value in (
            '"\\u0000"',
            '"{\\"s\\":1}"',
            '"\\\\"',
            '"NaN"',
            "7",
            "null",
            "[]",
        )
    ),
    *(
        make_frame_with_replacement('["1"]', value)
        for value in ("null", "[]", "[null]", "[1]", "[[]]", '"1"', "{}", '["1",]', "0")
    ),
    *(
        make_frame_with_replacement(f'"{key}":', f'"{key.upper()}":')
        for key in ("data", "type", "c", "s", "p")
    ),
    make_frame_with_replacement('"s":', '"\\u0073":'),
    make_frame_with_replacement('"p":', '"p":"first","p":'),
    make_frame_with_replacement('"v":2', '"v":2,"v":"last"'),
    make_frame_with_replacement(
        '"v":2', '"v":2,"c":null,"x":{"s":1,"s":[NaN]},"":true'
    ),
    make_frame_with_replacement('"v":2', '"v":2,"x":' + "[" * 500 + "]" * 500),
    make_frame_with_replacement('"data":', '"data":[1,{"s":[]}],"data":'),
    make_frame_with_replacement('"type":', '"data":null,"type":'),
    *(
        make_frame_with_replacement("}]", "}," + element + "]")
        for element in ("null", "1", "[]", "{}", json.dumps(_TRADE_JSON), _TRADE_JSON)
    ),
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, alternatives: list, default, probability: float = 0.05):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def symbol(self) -> str:
        return self.sometimes(SYMBOLS, HOT_SYMBOL, 0.65)

    def moment(self) -> int:
        return (
            self.pick(BURST_TIMESTAMPS)
            + self.random.randint(-6, 6) * 30 * SECOND
            + self.pick([-1, 0, 0, 1])
        )

    def trade(self, base_ms: int) -> tuple:
        trade_ms = self.sometimes(
            [self.moment()], base_ms + self.pick([0, 0, 1, 30 * SECOND, -MINUTE]), 0.2
        )
        price = self.pick([100.0, 100.0, 101.0, 102.0, 102.5, 99.0, 105.0, 120.25])
        volume = self.pick([1.0, 2.5, 0.1, 1000.0])
        return (
            self.pick(CONDITION_CODES),
            self.symbol(),
            self.sometimes(EDGE_CASE_NUMBERS, price),
            self.sometimes(EDGE_CASE_TIMESTAMPS, trade_ms, 0.03),
            self.sometimes(EDGE_CASE_NUMBERS, volume),
        )

    def messages(self, count: int) -> list[tuple[int, str, list]]:
        messages = []
        for _ in range(count):
            received_ms = self.moment()
            trades = [
                self.trade(received_ms) for _ in range(self.pick([0, 1, 1, 2, 3, 9]))
            ]
            duplicates = [(received_ms, *self.pick(messages)[1:])] if messages else []
            messages.append(
                self.sometimes(
                    duplicates,
                    (received_ms, self.pick(["trade", "trade", ""]), trades),
                    0.2 * len(duplicates),
                )
            )
        return messages

    def frame(self, msg_type: str, trades: list) -> str:
        data = [dict(zip("csptv", trade)) for trade in trades]
        json_options = self.pick(
            [{"separators": (",", ":"), "sort_keys": True}] * 3 + [{}, {"indent": 1}]
        )
        return json.dumps(
            {"data": data, "type": msg_type},
            ensure_ascii=self.random.random() < 0.1,
            **json_options,
        )

    def payload(self, msg_type: str, trades: list) -> bytes | None:
        encoded = wire.encode(
            msg_type, trades, self.pick([None, None, 1, 2]), self.random.random() < 0.2
        )
        truncate_at = self.random.randrange(len(encoded))
        edge_cases = [
            None,
            b"",
            encoded[:truncate_at],
            encoded + b"\xff",
            encoded[:-1] + b"\xff",
            b"\x02\x04" + encoded,
            b"\0\0" + encoded,
        ]
        return self.sometimes(edge_cases, encoded, 0.15)

    def history(self) -> dict[tuple, tuple]:
        """Generate hourly prices where some symbols are correlated and one stays constant."""
        rows, prices = {}, dict.fromkeys(SYMBOLS, 100.0)
        for hour in range(200, 240):
            group_returns = [self.random.gauss(0, 0.01) for _ in range(4)]
            for index, symbol in enumerate(SYMBOLS):
                if symbol != "007":
                    prices[symbol] *= (
                        1 + group_returns[index % 4] + self.random.gauss(0, 0.006)
                    )
                if self.random.random() < 0.9:
                    rows[symbol, START_MS + hour * HOUR + HOUR - 2] = (
                        prices[symbol],
                        1.0,
                        None,
                    )
        return rows


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    generator = _DataGenerator(seed)
    pick = generator.pick
    sometimes = generator.sometimes
    messages = generator.messages(300)

    raw_frames = [
        (received_ms, generator.frame(*message)) for received_ms, *message in messages
    ] + [(generator.moment(), frame) for frame in EDGE_CASE_FRAMES]
    frames = [
        (
            seq**4 - 9,
            sometimes([1, 2, seq], received_ms // DAY % 5, 0.2),
            timestamp(received_ms),
            text,
        )
        for seq, (received_ms, text) in enumerate(raw_frames)
    ]

    ticks = [
        (seq**5 - 9, pos, timestamp(received_ms), *trade)
        for seq, (received_ms, _, trades) in enumerate(messages)
        for pos, trade in enumerate(trades)
    ]
    edge_case_trades = [
        None,
        (None, None, 1.0, 1, 1.0),
        (None, "abc", 1e39, 1, 1e-50),
        ([], "abc", 16777217.0, 1, None),
    ]
    envelopes = [
        (
            seq,
            sometimes([None, [*trades, pick(edge_case_trades)]], trades, 0.2),
            sometimes([None], msg_type),
        )
        for seq, (_, msg_type, trades) in enumerate(messages)
    ]

    latest_offsets = {0: 0, 1: 65_500, 7: 3_000_000_000}
    records = []
    for received_ms, msg_type, trades in messages[40:] + generator.messages(40):
        partition = pick([0, 0, 1, 7])
        latest_offsets[partition] += sometimes([2, 9, 200_000], 1, 0.1)
        sent_at = timestamp(
            received_ms + pick([0, 5, -5, MINUTE, -MINUTE, MINUTE + 1, -MINUTE - 1])
        )
        key = sometimes([b"", b"\xff\0"], None)
        value = generator.payload(msg_type, trades)
        records.append(
            (
                latest_offsets[partition],
                partition,
                "trading_data",
                key,
                value,
                sent_at,
                0,
            )
        )
    commits = []
    for row_id in range(25):
        offset, partition, *_ = pick(records)
        end_offset = latest_offsets[partition] + 1
        committed_offset = pick(
            [offset, offset, offset - 1, -(2**63), end_offset, end_offset + 1]
        )
        group = pick(
            ["trading_data", "trading_data", "Trading_Data", "", f"group {row_id}"]
        )
        commits.append(
            (
                row_id,
                group,
                sometimes([99], partition),
                committed_offset,
                timestamp(pick(BURST_TIMESTAMPS[:2])),
            )
        )

    stored_trades = generator.history()
    for _, _, trades in messages[::2] + generator.messages(300):
        for c, s, p, t, v in trades:
            if FIRST_STORABLE_MS <= t <= LAST_STORABLE_MS and not (
                s == "007" and t > START_MS + 200 * HOUR
            ):
                condition = (
                    None
                    if c is None
                    else ",".join(code for code in c if code is not None)
                )
                stored_trades[s, t] = (
                    sometimes([None], p),
                    sometimes([None], v),
                    condition,
                )
    bounds = (
        [None] * 60
        + [timestamp(t) for _, t in stored_trades]
        + [timestamp(generator.moment()) for _ in range(300)]
    )
    requests = [
        (row_id, sometimes([None, "?"], generator.symbol()), pick(bounds), pick(bounds))
        for row_id in range(400)
    ]

    lookups = []
    for row_id in range(250):
        query_text = sometimes(["unwatched"], pick(SYMBOLS[:-1]))
        exact_match = (query_text, "found")
        non_matches = [
            None,
            (None, None),
            (query_text + " ", ""),
            (query_text.swapcase() + "x", ""),
        ]
        candidates = pick(
            [
                None,
                [],
                non_matches,
                [exact_match],
                [*non_matches, exact_match, exact_match],
            ]
        )
        lookups.append(
            (
                row_id,
                sometimes([row_id], row_id % 4),
                timestamp(generator.moment()),
                query_text,
                candidates,
            )
        )

    return {
        "feed_frames": frames,
        "parsed_envelopes": envelopes,
        "topic_records": records + records[::9] + [records[0]] * 30,
        "offset_commits": commits,
        "raw_ticks": ticks + ticks[::9] + [ticks[0]] * 30,
        "stored_trades": [
            (s, p, timestamp(t), v, condition)
            for (s, t), (p, v, condition) in stored_trades.items()
        ],
        "range_requests": requests,
        "symbol_lookups": lookups,
        "watchlist": [
            (symbol,)
            for symbol in (
                *SYMBOLS[:5],
                *SYMBOLS[6:],
                HOT_SYMBOL,
                None,
                None,
                "never traded",
            )
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``<data_dir>/<name>.parquet`` with its rows in random order."""
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(name, random.Random(0).sample(rows, len(rows))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
