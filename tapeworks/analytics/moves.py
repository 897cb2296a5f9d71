"""Detect price move events: trades where the price has moved by a given percentage since the previous event.

Each event depends on the previous one, but no single task has to scan a symbol's full history:

1. Summarise each time slice independently, for any possible entry anchor (the previous event's price).
2. Propagate anchors through the summaries in time order, in passes of bounded size, to get each slice's actual anchor.
3. Scan each slice independently, starting from that anchor.
"""

import bisect
import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeworks.analytics.series import interval_start, filter_valid_prices, time_order
from tapeworks.plans.sliced import TIME_SLICE, running_count
from tapeworks.shipping import register_pickle_by_value
from tapeworks.sources.workspace import materialize

register_pickle_by_value(__name__)

# Every price meets the move threshold against this sentinel, so a symbol's first trade is always an event.
_NO_ANCHOR = 0.0
_SLICE_ANCHOR_SCHEMA = "symbol string, slice bigint, anchor double, exit double"
CANDIDATES_PER_PASS = 2_000_000


def detect_move_events(
    trades: DataFrame, percent: float = 1, leg_size: int = CANDIDATES_PER_PASS
) -> DataFrame:
    """Return each symbol's first trade and every trade priced at least ``percent`` away from the previous event."""

    def changes_since_last_event(window: WindowSpec) -> dict[str, Column]:
        return {
            "direction": F.zeroifnull(
                F.signum(F.col("price") - F.lag("price").over(window)).cast("int")
            ),
            "n_trades": F.col("trade_no") - F.lag("trade_no", 1, 0).over(window),
        }

    events = time_order().running(
        materialize(_find_events(trades, percent, leg_size)), event_no=running_count()
    )
    enriched_events = time_order().neighbours(events, 1, changes_since_last_event)
    return enriched_events.select(
        "symbol", "event_no", "trade_ts", "price", "direction", "n_trades"
    )


def _find_events(trades: DataFrame, percent: float, leg_size: int) -> DataFrame:
    """Return the event trades with ``trade_no``, their 1-based position among the symbol's trades."""

    @F.arrow_udf("array<array<double>>")
    def outcomes_udf(prices: pa.Array) -> pa.Array:
        rows = prices.to_numpy(zero_copy_only=False)
        return pa.array(
            [_compute_candidate_outcomes(row, percent) for row in rows],
            pa.list_(pa.list_(pa.float64())),
        )

    @F.arrow_udf("array<int>")
    def event_indices_udf(prices: pa.Array, anchors: pa.Array) -> pa.Array:
        rows = zip(prices.to_numpy(zero_copy_only=False), anchors.to_pylist())
        return pa.array(
            [_walk(row, anchor, percent) for row, anchor in rows], pa.list_(pa.int32())
        )

    def event_at(idx: Column) -> Column:
        return F.get("trades", idx).withField(
            "trade_no", F.col("trades_before") + idx + 1
        )

    slices = materialize(
        filter_valid_prices(trades)
        .groupBy(interval_start(TIME_SLICE).alias("slice"), "symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("trade_ts", "price"))).alias("trades"),
            F.count("*").alias("n"),
        )
    )
    summaries = materialize(
        slices.select(
            "symbol", "slice", "n", outcomes_udf("trades.price").alias("outcomes")
        )
    )
    passes = materialize(assign_passes(summaries, leg_size))
    with_anchors = slices.join(
        passes.join(
            _compute_entry_anchors(summaries, passes, percent), ["slice", "symbol"]
        ),
        ["slice", "symbol"],
    )
    with_event_indices = with_anchors.withColumn(
        "places", event_indices_udf("trades.price", "anchor")
    )
    return with_event_indices.select(
        "symbol", F.inline(F.transform("places", event_at))
    )


def assign_passes(summaries: DataFrame, leg_size: int) -> DataFrame:
    """Assign each slice a trade offset (``trades_before``) and a pass number (``leg``).

    Excluding its last slice, a pass has fewer than ``leg_size`` candidates per symbol.
    """
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = summaries.select(
        "symbol", "slice", "n", F.array_size(F.col("outcomes")[0]).alias("candidates")
    )
    prior_trades, prior_candidates = (
        F.zeroifnull(F.sum(name).over(preceding_window)) for name in ("n", "candidates")
    )
    return counts.withColumns(
        {"trades_before": prior_trades, "leg": F.floor(prior_candidates / leg_size)}
    ).drop("n")


def _compute_entry_anchors(
    summaries: DataFrame, passes: DataFrame, percent: float
) -> DataFrame:
    """Compute each slice's entry ``anchor``. Each pass covers all symbols, and its exit anchors seed the next pass."""
    results = [
        summaries.sparkSession.createDataFrame([], _SLICE_ANCHOR_SCHEMA).limit(0)
    ]
    for (pass_id,) in sorted(passes.select("leg").distinct().collect()):
        anchors = (
            reduce(DataFrame.union, results)
            .groupBy("symbol")
            .agg(F.max_by("exit", "slice").alias("anchor"))
        )
        pass_summaries = summaries.join(
            passes.filter(F.col("leg") == pass_id), ["slice", "symbol"], "left_semi"
        )
        pass_summaries = pass_summaries.join(anchors, "symbol", "left").fillna(
            {"anchor": _NO_ANCHOR}
        )
        sorted_summaries = pass_summaries.repartition("symbol").sortWithinPartitions(
            "symbol", "slice"
        )
        results.append(
            materialize(
                sorted_summaries.mapInArrow(
                    partial(_propagate_anchors, percent=percent), _SLICE_ANCHOR_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, results)


def _has_moved(price: float, anchor: float, percent: float) -> bool:
    return abs(price - anchor) * 100 >= anchor * percent


def _find_next_outside_band(
    prices: np.ndarray, idx: int, low: float, high: float
) -> int:
    """Return the first index at or after ``idx`` with a price outside [low, high], or ``len(prices)`` if none.

    In-band prices are skipped in vectorized chunks.
    """
    chunk_size = 64
    while idx < len(prices) and low <= prices[idx] <= high:
        chunk = prices[idx : idx + chunk_size]
        idx += int(((chunk < low) | (chunk > high)).argmax()) or len(chunk)
        chunk_size *= 4
    return idx


def _no_event_band(
    min_anchor: float, max_anchor: float, percent: float
) -> tuple[float, float]:
    """Return the price band that triggers no event for any anchor in the range, with a margin for rounding error."""
    threshold = percent / 100 * (1 - 1e-6)
    return max_anchor * (1 - threshold), min_anchor * (1 + threshold)


def _walk(prices: Sequence[float], anchor: float, percent: float) -> list[int]:
    """Return the indices of the events in ``prices``, given the entry ``anchor``."""
    prices = np.asarray(prices, float)
    event_indices = []
    idx = -1
    while (
        idx := _find_next_outside_band(
            prices, idx + 1, *_no_event_band(anchor, anchor, percent)
        )
    ) < len(prices):
        if _has_moved(price := prices.item(idx), anchor, percent):
            event_indices.append(idx)
            anchor = price
    return event_indices


def _compute_candidate_outcomes(
    prices: Sequence[float], percent: float
) -> list[list[float]]:
    """Return the candidate prices for the slice's first event, in time order, and the last event price for each.

    Only a new high or low can be the first to leave the band around an unknown anchor, and only while some band still
    contains all earlier prices. All candidates are tracked in one scan; paths that reach the same event are merged.
    """
    prices, idx = np.asarray(prices, float), 0
    low = high = prices.item(0)
    anchors = [(low, 0)]
    merged_into = {}
    candidates = [0]
    while True:
        band_low, band_high = _no_event_band(anchors[0][0], anchors[-1][0], percent)
        if (
            idx := _find_next_outside_band(
                prices, idx + 1, max(low, band_low), min(high, band_high)
            )
        ) == len(prices):
            break
        price = prices.item(idx)
        if is_anchor := not low <= price <= high:
            candidates.append(idx)
            low, high = min(low, price), max(high, price)
            if (high - low) * 100 > (high + low) * percent * (1 + 1e-6):
                low, high = -math.inf, math.inf
        for end in (0, -1):
            while anchors and _has_moved(price, anchors[end][0], percent):
                merged_into[anchors.pop(end)[1]] = idx
                is_anchor = True
        if is_anchor:
            bisect.insort(anchors, (price, idx))

    last_event = {}
    for idx, successor in reversed(merged_into.items()):
        last_event[idx] = last_event.get(successor, successor)
    return prices[
        [candidates, [last_event.get(idx, idx) for idx in candidates]]
    ].tolist()


def _get_exit_anchor(
    anchor: float, outcomes: list[list[float]], percent: float
) -> float:
    """Return the slice's exit anchor, which equals the entry anchor if no candidate triggers an event."""
    return next(
        (last for first, last in zip(*outcomes) if _has_moved(first, anchor, percent)),
        anchor,
    )


def _propagate_anchors(
    batches: Iterator[pa.RecordBatch], percent: float
) -> Iterator[pa.RecordBatch]:
    """Yield the entry and exit anchors for each slice summary. Input must be sorted by symbol and time."""
    current_symbol, anchor = None, _NO_ANCHOR
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            entry_anchor = anchor if row["symbol"] == current_symbol else row["anchor"]
            current_symbol = row["symbol"]
            anchor = _get_exit_anchor(entry_anchor, row["outcomes"], percent)
            records.append(
                {
                    "symbol": current_symbol,
                    "slice": row["slice"],
                    "anchor": entry_anchor,
                    "exit": anchor,
                }
            )
        yield pa.RecordBatch.from_pylist(records)
