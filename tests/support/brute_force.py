"""Row-by-row reference implementations for queries with no SQL equivalent, each named after its query."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from math import inf

from tests.support import wire
from tests.support.rows import to_epoch_millis, read_table, timestamp

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def is_storable_timestamp(t: int) -> bool:
    return to_epoch_millis(datetime.min) <= t <= to_epoch_millis(datetime.max)


def _to_hex(value: bytes | None) -> str | None:
    return None if value is None else value.hex().upper()


def _normalize_nans(*values) -> tuple:
    return tuple("NaN" if value != value else value for value in values)


def _read_frames(data_dir: str) -> list[dict]:
    rows = sorted(read_table(data_dir, "feed_frames"), key=lambda row: row["seq"])
    return [
        row | dict(zip(("reason", "type", "trades"), wire.parse_frame(row["frame"])))
        for row in rows
    ]


def _read_valid_frames(data_dir: str) -> list[dict]:
    return [frame for frame in _read_frames(data_dir) if frame["reason"] is None]


def records(data_dir: str) -> list[dict]:
    """Return deduplicated, decoded topic records in upsert order: timestamp, partition, offset."""
    deduped = {
        (row["msg_partition"], row["msg_offset"]): row
        for row in read_table(data_dir, "topic_records")
    }
    return [
        row
        | {"id": key}
        | dict(zip(("type", "trades"), wire.decode(row["msg_value"]) or (None, None)))
        for key, row in sorted(
            deduped.items(), key=lambda item: (item[1]["msg_timestamp"], item[0])
        )
    ]


def apply_upserts(trades) -> dict[tuple, tuple]:
    """Upsert (c, s, p, t, v, ...) trades in order and return the table keyed by (symbol, timestamp)."""
    table = {}
    for c, s, p, t, v, *extra in trades:
        if is_storable_timestamp(t):
            condition = (
                None if c is None else ",".join(code for code in c if code is not None)
            )
            table[s, timestamp(t)] = (s, p, timestamp(t), v, condition, *extra)
    return table


def flatten_trades(messages: list[dict]) -> list[tuple]:
    return [trade for message in messages for trade in message["trades"] or []]


def _stored(data_dir: str) -> dict[tuple, tuple]:
    return {
        (row["symbol"], row["trade_ts"]): tuple(row.values())
        for row in read_table(data_dir, "stored_trades")
    }


def read_price_series(data_dir: str) -> dict[str, list[tuple]]:
    rows = sorted(_stored(data_dir).items())
    return group_by_key(
        (symbol, (time, price))
        for (symbol, time), (_, price, *_) in rows
        if price and 0 < price < inf
    )


def frames_to_table(data_dir):
    return list(apply_upserts(flatten_trades(_read_frames(data_dir))).values())


def validate_frames(data_dir):
    return [
        (frame["seq"], frame["reason"] is None, frame["reason"])
        for frame in _read_frames(data_dir)
    ]


def rejected_frames(data_dir):
    return [
        (frame["seq"], frame["frame"], frame["reason"])
        for frame in _read_frames(data_dir)
        if frame["reason"]
    ]


def parse_frames(data_dir):
    return [
        (frame["seq"], frame["type"], frame["trades"])
        for frame in _read_valid_frames(data_dir)
    ]


envelope_project = parse_frames


def lead_symbol(data_dir):
    rows = [row for row in read_table(data_dir, "parsed_envelopes") if row["msg_data"]]
    return [
        (row["seq"], (row["msg_data"][0] or {}).get("s"), len(row["msg_data"]))
        for row in rows
    ]


def topic_sink(data_dir):
    return [
        (
            "trading_data",
            0,
            frame["seq"],
            frame["received_at"],
            _to_hex(wire.encode(frame["type"], frame["trades"])),
        )
        for frame in _read_valid_frames(data_dir)
    ]


def nonempty_envelopes(data_dir):
    return [row for row in parse_frames(data_dir) if row[2]]


def parse_first_token(data_dir):
    rows = []
    for frame in _read_frames(data_dir):
        # Python treats the four information separators (U+001C-U+001F) as whitespace, but Unicode does not.
        token = re.search(r"[\S\x1c-\x1f]+", frame["frame"] or "")
        reason, _, trades = wire.parse_frame(token and token.group())
        rows.append(
            (
                frame["seq"],
                frame["reason"] is None,
                reason is None,
                None if reason else len(trades),
            )
        )
    return rows


def lead_symbol_progress(data_dir):
    frames = [frame for frame in _read_frames(data_dir) if frame["trades"]]
    return [
        (
            frame["seq"],
            frame["received_at"],
            frame["trades"][0][1],
            len(frame["trades"]),
        )
        for frame in frames
    ]


def feed_health_hourly(data_dir):
    frames_by_hour = group_by_key(
        (f["received_at"].replace(minute=0, second=0, microsecond=0), f)
        for f in _read_frames(data_dir)
    )
    return [
        (
            hour,
            len(frames),
            sum(frame["reason"] is None for frame in frames),
            sum(frame["trades"] == [] for frame in frames),
            sum(frame["type"] == "ping" for frame in frames if frame["reason"]),
            sum(frame["type"] != "ping" for frame in frames if frame["reason"]),
            len(flatten_trades(frames)),
            sum(len((frame["frame"] or "").encode()) for frame in frames),
            len({frame["session_id"] for frame in frames}),
        )
        for hour, frames in frames_by_hour.items()
    ]


def feed_schema_drift(data_dir):
    seqs_by_field = defaultdict(list)
    for frame in _read_frames(data_dir):
        envelope = wire.parse_json_object(frame["frame"]) or {}
        data = envelope["data"] if isinstance(envelope.get("data"), list) else []
        for level, fields in [
            ("envelope", envelope),
            *(("trade", item) for item in data if isinstance(item, dict)),
        ]:
            for key, value in fields.items():
                seqs_by_field[
                    level, key, _JSON_TYPES.get(type(value), "object")
                ].append(frame["seq"])
    return [
        (*key, len(seqs), len(set(seqs)), min(seqs), max(seqs))
        for key, seqs in seqs_by_field.items()
    ]


def stream_feed_to_topic(data_dir):
    return [
        (seq, None, _to_hex(wire.encode(msg_type, trades)))
        for seq, msg_type, trades in parse_frames(data_dir)
    ]


def stream_drop_resent_frames(data_dir):
    frames_by_text = group_by_key(
        (frame["frame"], frame) for frame in _read_frames(data_dir) if frame["trades"]
    )
    return [
        (frames[0]["seq"], frames[0]["received_at"], frames[-1]["seq"], len(frames))
        for frames in frames_by_text.values()
    ]


def stream_feed_to_table(data_dir):
    watchlist_symbols = {row["symbol"] for row in read_table(data_dir, "watchlist")}
    subscriptions = {
        (lookup["session_id"], lookup["query_text"])
        for lookup in read_table(data_dir, "symbol_lookups")
        for candidate in lookup["candidates"] or []
        if candidate
        and candidate["symbol"] == lookup["query_text"] in watchlist_symbols
    }
    frames = _read_valid_frames(data_dir)
    subscribed_trades = (
        trade
        for frame in frames
        for trade in frame["trades"]
        if (frame["session_id"], trade[1]) in subscriptions
    )
    return list(apply_upserts(subscribed_trades).values())


def backfill_frames_into_table(data_dir):
    backfilled = apply_upserts(
        (*trade, frame["seq"])
        for frame in _read_valid_frames(data_dir)
        for trade in frame["trades"]
    )
    return list(
        (
            {key: (*row, None) for key, row in _stored(data_dir).items()} | backfilled
        ).values()
    )


def encode_envelopes(data_dir):
    rows = []
    for envelope in read_table(data_dir, "parsed_envelopes"):
        reason, trades = wire.validate_envelope(
            envelope["msg_data"], envelope["msg_type"]
        )
        rows.append(
            (
                envelope["seq"],
                None if reason else _to_hex(wire.encode(envelope["msg_type"], trades)),
                reason,
            )
        )
    return rows


def decode_envelopes(data_dir):
    return [
        (*row["id"], row["type"], row["trades"])
        for row in records(data_dir)
        if row["type"] is not None
    ]


def topic_replay(data_dir):
    return [
        (
            *row["id"],
            _to_hex(row["msg_key"]),
            row["type"] is not None,
            row["type"],
            row["trades"],
        )
        for row in records(data_dir)
    ]


def decode_topic_trades(data_dir):
    return [
        (*row["id"], pos, *trade)
        for row in records(data_dir)
        for pos, trade in enumerate(row["trades"] or [])
    ]


expand_struct = decode_topic_trades


def undecodable_records(data_dir):
    failures_by_partition = defaultdict(list)
    for row in sorted(records(data_dir), key=lambda row: row["id"]):
        failures = failures_by_partition[row["msg_partition"]]
        if row["type"] is None:
            failures.append(
                [
                    *row["id"],
                    row["msg_timestamp"],
                    _to_hex(row["msg_value"]),
                    not failures,
                    0,
                ]
            )
        elif failures:
            failures[-1][-1] += 1
    return [row for rows in failures_by_partition.values() for row in rows]


def rekey_topic_by_symbol(data_dir):
    return [
        (
            *row["id"],
            _to_hex(symbol.encode()),
            _to_hex(wire.encode(row["type"], trades)),
            len(trades),
        )
        for row in records(data_dir)
        for symbol, trades in group_by_key(
            (trade[1], trade) for trade in row["trades"] or []
        ).items()
    ]


def stream_topic_to_table(data_dir):
    return list(apply_upserts(flatten_trades(records(data_dir))).values())


def stream_recover_from_corrupt_record(data_dir):
    partition_counts = [
        (
            partition,
            sum(row["type"] is not None for row in rows),
            sum(row["msg_value"] is None for row in rows),
            sum(row["type"] is None and row["msg_value"] is not None for row in rows),
            len(flatten_trades(rows)),
        )
        for partition, rows in group_by_key(
            (row["msg_partition"], row) for row in records(data_dir)
        ).items()
    ]
    return [
        (*row, any(counts[3] for counts in partition_counts))
        for row in partition_counts
    ]


def topic_resume_from_commits(data_dir):
    commits = sorted(
        read_table(data_dir, "offset_commits"),
        key=lambda row: (row["committed_at"], row["commit_id"]),
    )
    committed_offsets = {
        row["msg_partition"]: row["next_offset"]
        for row in commits
        if row["group_name"] == "trading_data"
    }
    delivered = []
    for partition, rows in group_by_key(
        (row["msg_partition"], row) for row in records(data_dir)
    ).items():
        offsets = [row["msg_offset"] for row in rows]
        committed_offset = committed_offsets.get(partition, inf)
        can_resume = min(offsets) <= committed_offset <= max(offsets) + 1
        for row in rows:
            if not can_resume or row["msg_offset"] >= committed_offset:
                n_trades = None if row["type"] is None else len(row["trades"])
                delivered.append(
                    (
                        *row["id"],
                        "commit" if can_resume else "earliest",
                        row["type"],
                        n_trades,
                    )
                )
    return delivered


def repair_table_from_topic(data_dir):
    stored = _stored(data_dir)
    return [
        row
        for key, row in apply_upserts(flatten_trades(records(data_dir))).items()
        if key not in stored
    ]


def reconcile_topic_with_table(data_dir):
    replayed = apply_upserts(flatten_trades(records(data_dir)))
    stored = _stored(data_dir)
    daily_counts = defaultdict(Counter)
    for key in replayed.keys() | stored.keys():
        if key in replayed and key in stored:
            outcome = (
                "equal"
                if _normalize_nans(*replayed[key]) == _normalize_nans(*stored[key])
                else "different"
            )
        else:
            outcome = "topic" if key in replayed else "table"
        daily_counts[key[0], key[1].date()][outcome] += 1
    return [
        (*symbol_date, n["equal"], n["different"], n["topic"], n["table"])
        for symbol_date, n in daily_counts.items()
    ]


def reconcile_feed_with_topic(data_dir):
    feed, topic = (
        group_by_key(
            (s, _normalize_nans(p, t, v)) for _, s, p, t, v in flatten_trades(messages)
        )
        for messages in (_read_frames(data_dir), records(data_dir))
    )
    counts_by_symbol = {
        symbol: (Counter(feed[symbol]), Counter(topic[symbol]))
        for symbol in {*feed, *topic}
    }
    return [
        (symbol, *(n.total() for n in (a, b, a & b, a - b, b - a)))
        for symbol, (a, b) in counts_by_symbol.items()
    ]


def stream_delivery_check(data_dir):
    publish_times = group_by_key(
        (key, to_epoch_millis(row["msg_timestamp"]))
        for row in records(data_dir)
        for key in {(s, t) for _, s, _, t, _ in row["trades"] or []}
    )
    rows = []
    for frame in _read_valid_frames(data_dir):
        for pos, (_, s, _, t, _) in enumerate(frame["trades"]):
            delays = [
                delay
                for published_ms in publish_times[s, t]
                if abs(delay := published_ms - to_epoch_millis(frame["received_at"]))
                <= 60_000
            ]
            rows.append(
                (frame["seq"], pos, s, t, len(delays), min(delays, default=None))
            )
    return rows


def exponential_averages(data_dir):
    rows = []
    for symbol, series in read_price_series(data_dir).items():
        closes = {
            time.replace(second=0, microsecond=0): price for time, price in series
        }
        fast_ema = slow_ema = next(iter(closes.values()))
        for minute, close in closes.items():
            fast_ema = fast_ema + 2 / 13 * (close - fast_ema)
            slow_ema = slow_ema + 2 / 27 * (close - slow_ema)
            rows.append((symbol, minute, close, fast_ema, slow_ema))
    return rows


def price_move_events(data_dir):
    rows = []
    for symbol, series in read_price_series(data_dir).items():
        anchor_price = None
        anchor_pos = -1
        event_number = 0
        for pos, (time, price) in enumerate(series):
            if (
                anchor_price is None
                or abs(Fraction(price) - anchor_price) >= anchor_price / 100
            ):
                event_number = event_number + 1
                direction = (
                    0 if anchor_price is None else 1 if price > anchor_price else -1
                )
                rows.append(
                    (symbol, event_number, time, price, direction, pos - anchor_pos)
                )
                anchor_price, anchor_pos = Fraction(price), pos
    return rows
