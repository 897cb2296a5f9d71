"""Batch range queries and as-of lookups on the trade table, without joining requests to every trade they cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.analytics.candles import ohlc_aggregates, ohlc_rollup_aggregates
from tapeworks.analytics.series import filter_valid_prices
from tapeworks.functions.times import (
    FIRST_STORABLE_MS,
    LAST_STORABLE_MS,
    floor_to,
    from_millis,
    to_millis,
)
from tapeworks.plans.ranges import (
    RUN_KEY,
    explode_covering_runs,
    explode_enclosing_cells,
)
from tapeworks.plans.sliced import TIME_SLICE, SlicedOrder, running_max


def _build_segment_candles(trades: DataFrame, ranges: DataFrame) -> DataFrame:
    """Build candles for segments bounded by range endpoints and slice starts, so no range splits a segment."""
    endpoints = ranges.select(
        "symbol", F.explode(F.array("low", "high")).alias("ms")
    ).distinct()
    is_trade = F.col("price").isNotNull()
    window = (
        Window.partitionBy("slice", "symbol")
        .orderBy("ms", is_trade)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _build_timeline(trades, endpoints)
        .withColumn("slice", floor_to("ms", TIME_SLICE))
        .withColumn(
            "start",
            F.greatest(F.max(F.when(~is_trade, F.col("ms"))).over(window), "slice"),
        )
        .filter(is_trade)
        .groupBy("slice", "symbol", "start")
        .agg(F.count("*").alias("n_trades"), *ohlc_aggregates("ms"))
    )


def _build_timeline(trades: DataFrame, lookup_times: DataFrame) -> DataFrame:
    """Union trades (``symbol``, ``ms``, ``price``) with lookup timestamps, which get a null price."""
    prices = filter_valid_prices(trades).select(
        "symbol", to_millis("trade_ts").alias("ms"), "price"
    )
    return prices.unionByName(lookup_times, allowMissingColumns=True)


def range_summaries(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the trade count and OHLC prices over [from_ts, to_ts) for each request."""
    ranges = requests.select(
        "request_id",
        "symbol",
        F.greatest(to_millis("from_ts"), F.lit(FIRST_STORABLE_MS)).alias("low"),
        F.least(to_millis("to_ts"), F.lit(LAST_STORABLE_MS + 1)).alias("high"),
    ).filter(F.col("symbol").isNotNull() & (F.col("low") < F.col("high")))
    cells = (
        explode_enclosing_cells(_build_segment_candles(trades, ranges), "start")
        .groupBy("symbol", *RUN_KEY, "cell_start")
        .agg(F.sum("n_trades").alias("n_trades"), *ohlc_rollup_aggregates("start"))
    )
    # Force a sort-merge join. Spark estimates the size of the exploded runs from the much smaller requests table
    # and would otherwise broadcast them.
    summaries = (
        explode_covering_runs(ranges, "low", "high")
        .join(cells.hint("merge"), [*RUN_KEY, "symbol"])
        .filter(
            (F.col("cell_start") >= F.col("run_start"))
            & (F.col("cell_start") < F.col("run_end"))
        )
        .groupBy("request_id")
        .agg(F.sum("n_trades").alias("n_trades"), *ohlc_rollup_aggregates("cell_start"))
    )
    return (
        requests.select("request_id")
        .join(summaries, "request_id", "left")
        .fillna({"n_trades": 0})
    )


def prices_as_of(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """As-of join each request to its symbol's last trade at or before ``to_ts``, or the latest if ``to_ts`` is null.

    Lookup timestamps are deduplicated, interleaved with the trades and forward-filled with the last known price.
    """
    lookups = requests.withColumn(
        "ms", F.coalesce(to_millis("to_ts"), F.lit(LAST_STORABLE_MS))
    )
    lookup_times = (
        lookups.filter(F.col("symbol").isNotNull()).select("symbol", "ms").distinct()
    )
    is_lookup = F.col("price").isNull()
    filled_timeline = SlicedOrder(
        ["symbol"], ["ms", is_lookup], floor_to("ms", TIME_SLICE)
    ).running(
        _build_timeline(trades, lookup_times),
        last=running_max(F.when(~is_lookup, F.struct("ms", "price"))),
    )
    return lookups.join(
        filled_timeline.filter(is_lookup), ["symbol", "ms"], "left"
    ).select(
        "request_id",
        "last.price",
        from_millis("last.ms").alias("price_ts"),
        (to_millis("to_ts") - F.col("last.ms")).alias("age_ms"),
    )
