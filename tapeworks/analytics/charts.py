"""Views of the trade table for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.analytics.series import (
    interval_start,
    filter_valid_prices,
    relative_change,
    trade_date,
)
from tapeworks.functions.times import DAY, MINUTE, floor_to, from_millis


def _daily_ohlc(trades: DataFrame) -> DataFrame:
    daily_groups = filter_valid_prices(trades).groupBy("symbol", trade_date())
    return daily_groups.agg(
        F.min_by("price", "trade_ts").alias("open_price"),
        F.max_by("price", "trade_ts").alias("close_price"),
        F.max("price").alias("day_high"),
        F.min("price").alias("day_low"),
        F.max("trade_ts").alias("last_ts"),
    )


def quote_board(trades: DataFrame) -> DataFrame:
    """Return each symbol's last price, that day's range, and the change from its previous trading day's close."""
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    daily_prices = _daily_ohlc(trades).withColumns(
        {
            "age": F.row_number().over(latest_first),
            "previous_close": F.lead("close_price").over(latest_first),
        }
    )
    return daily_prices.filter(F.col("age") == 1).select(
        "symbol",
        "last_ts",
        F.col("close_price").alias("last_price"),
        "day_high",
        "day_low",
        "previous_close",
        relative_change(F.col("close_price"), F.col("previous_close")).alias(
            "change_ratio"
        ),
    )


def top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by open-to-close change, breaking ties by ascending symbol."""
    change = F.col("change_ratio")
    rank_window = Window.partitionBy("trade_date", "direction").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        _daily_ohlc(trades)
        .withColumn(
            "change_ratio", relative_change(F.col("close_price"), F.col("open_price"))
        )
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "trade_date",
            "direction",
            "place",
            "symbol",
            "open_price",
            "close_price",
            "change_ratio",
        )
    )


def forward_fill_prices(trades: DataFrame, interval_ms: int = 5 * MINUTE) -> DataFrame:
    """Resample prices to fixed intervals between each day's first and last trade, forward-filling gaps."""
    start, bucket = F.col("start"), F.col("bucket")
    day_window = Window.partitionBy("symbol", floor_to(start, DAY)).orderBy(start)
    return (
        filter_valid_prices(trades)
        .groupBy("symbol", interval_start(interval_ms).alias("start"))
        .agg(
            F.count("*").alias("n"),
            F.max_by("price", "trade_ts").alias("price"),
            F.max("trade_ts").alias("price_ts"),
        )
        .withColumn(
            "until", F.coalesce(F.lead(start).over(day_window) - interval_ms, start)
        )
        .withColumn("bucket", F.explode(F.sequence(start, "until", F.lit(interval_ms))))
        .select(
            "symbol",
            from_millis(bucket).alias("bucket_start"),
            F.when(bucket == start, F.col("n")).otherwise(0).alias("n_trades"),
            "price",
            "price_ts",
        )
    )


def downsample(trades: DataFrame, interval_ms: int = 15 * MINUTE) -> DataFrame:
    """Keep each interval's first, last, lowest and highest trade, preserving the shape of the line chart.

    This is M4 aggregation (Jugel et al., VLDB 2014). Price ties are broken by the earliest trade.
    """
    point = F.struct("trade_ts", "price")
    m4_aggs = {
        "first": F.min(point),
        "last": F.max(point),
        "low": F.min_by(point, F.struct("price", "trade_ts")),
        "high": F.min_by(point, F.struct(-F.col("price"), "trade_ts")),
    }
    return (
        filter_valid_prices(trades)
        .groupBy("symbol", interval_start(interval_ms))
        .agg(*(expr.alias(name) for name, expr in m4_aggs.items()))
        .select("symbol", *m4_aggs, F.inline(F.array_distinct(F.array(*m4_aggs))))
        .withColumns(
            {
                f"is_{name}": F.col(name)["trade_ts"] == F.col("trade_ts")
                for name in m4_aggs
            }
        )
        .drop(*m4_aggs)
    )
