"""Tests that approximate aggregations stay within their documented error bounds."""

import bisect
import random
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tapeworks.monitoring import queries as monitoring
from tapeworks.monitoring import trades
from tapeworks.sources.landed import RAW_TICKS
from tapeworks.streaming import live
from tapeworks.streaming.queries import stream_approx_hot_symbols
from tests.support.brute_force import group_by_key, is_storable_timestamp
from tests.support.rows import (
    write_landing_file,
    to_epoch_millis,
    read_table,
    to_tuples,
)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    ticks = [
        row
        for row in read_table(data_dir, "raw_ticks")
        if is_storable_timestamp(row["t"])
    ]
    delays_by_symbol = group_by_key(
        (row["s"], to_epoch_millis(row["received_at"]) - row["t"]) for row in ticks
    )
    result = to_tuples(monitoring.approx_arrival_delay_quantiles(spark, data_dir))
    assert len(result) == len(delays_by_symbol)
    for symbol, n_rows, *estimates in result:
        delays = sorted(delays_by_symbol[symbol])
        assert n_rows == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays
            assert (
                bisect.bisect_right(delays, estimate) >= (quantile - 0.002) * n_rows - 1
            )
            assert (
                bisect.bisect_left(delays, estimate) <= (quantile + 0.002) * n_rows + 1
            )


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    timestamps_by_symbol = group_by_key(
        (row["s"], row["t"]) for row in read_table(data_dir, "raw_ticks")
    )
    result = to_tuples(monitoring.approx_table_rows_per_symbol(spark, data_dir))
    assert len(result) == len(timestamps_by_symbol)
    for symbol, n_rows, estimate in result:
        n_keys = len(set(timestamps_by_symbol[symbol]))
        assert n_rows == len(timestamps_by_symbol[symbol]) and abs(
            estimate - n_keys
        ) <= max(2, 0.05 * n_keys)


def test_distinct_key_estimates_stay_accurate_beyond_sketch_exact_range(spark):
    ticks_df = spark.range(2_000_000).select(
        F.lit("A").alias("s"), F.shiftright("id", 1).alias("t")
    )
    assert (
        abs(trades.estimate_distinct_keys(ticks_df).first().est_keys - 1_000_000)
        < 50_000
    )


def assert_hot_symbols_within_bounds(result_df, arrivals):
    exact_counts = Counter(arrivals)
    daily_totals = Counter(day for day, _ in arrivals)
    reported = {
        (day, symbol): (estimate, day_rows)
        for day, symbol, estimate, day_rows in to_tuples(result_df)
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.02 * daily_totals[key[0]]
    } <= reported.keys()
    for key, (estimate, day_rows) in reported.items():
        assert (
            day_rows == daily_totals[key[0]] and exact_counts[key] >= 0.015 * day_rows
        )
        assert abs(estimate - exact_counts[key]) <= 0.005 * day_rows


def test_hot_symbols_are_within_bounds(spark, data_dir):
    arrivals = [
        (row["received_at"].date(), row["s"])
        for row in read_table(data_dir, "raw_ticks")
    ]
    assert_hot_symbols_within_bounds(
        stream_approx_hot_symbols(spark, data_dir), arrivals
    )


def test_hot_symbols_keep_bounded_state_across_restarts(spark, workspace, settings):
    rng = random.Random(4)
    received_at = datetime(2025, 3, 4)
    arrivals = []
    for frequent_symbols in (
        ["early"] * 400 + ["steady"] * 130,
        ["steady"] * 130 + ["warm"] * 250,
        ["steady"] * 130,
    ):
        symbols = frequent_symbols + [
            f"rare {rng.randrange(1_500)}" for _ in range(6_000 - len(frequent_symbols))
        ]
        arrivals += [(received_at.date(), symbol) for symbol in symbols]
        landing_dir = write_landing_file(
            workspace.path("landing"),
            RAW_TICKS,
            [(0, 0, received_at, None, symbol, 1.0, 0, 1.0) for symbol in symbols],
        )
        hot_symbols = live.HotSymbols(spark, workspace.table("hot"))
        hot_symbols.start(
            RAW_TICKS.stream(spark, landing_dir), settings
        ).awaitTermination()
    assert_hot_symbols_within_bounds(hot_symbols.read(), arrivals)
    assert {row.symbol for row in hot_symbols.read().collect()} == {"early", "steady"}
    assert len(hot_symbols.table.read().first().counters) <= hot_symbols.capacity
