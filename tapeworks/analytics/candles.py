"""OHLCV (open, high, low, close, volume) candles per symbol and interval."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.analytics.series import interval_start
from tapeworks.functions.numbers import is_positive
from tapeworks.functions.times import MINUTE, floor_to, from_millis

CHART_WIDTHS_MINUTES = (1, 5, 60, 1440)
CANDLE_COLUMNS = "open_price float, high_price float, low_price float, close_price float, total_volume double, n_trades bigint"


def _is_valid_trade() -> Column:
    return is_positive("price") & is_positive("volume")


def candles(trades: DataFrame, interval_ms: int) -> DataFrame:
    """Build one candle, including ``turnover``, per symbol and interval ``start`` with at least one keyed trade.

    Only trades with a finite, positive price and volume are aggregated. An interval with no valid trades produces
    a tombstone: an empty candle flagged ``deleted``, which removes the existing row from a candle table.
    """
    masked_cols = [
        F.when(_is_valid_trade(), F.col(name)).alias(name)
        for name in ("trade_ts", "price", "volume")
    ]
    return (
        trades.select(
            "symbol", interval_start(interval_ms).alias("start"), *masked_cols
        )
        .groupBy("symbol", "start")
        .agg(
            *ohlc_aggregates("trade_ts"),
            F.sum("volume").alias("total_volume"),
            F.count("price").alias("n_trades"),
            F.sum(F.col("price").cast("double") * F.col("volume")).alias("turnover"),
        )
        .withColumn("deleted", F.col("n_trades") == 0)
    )


def ohlc_aggregates(order_col: str) -> list[Column]:
    """Return aggregate expressions for the OHLC prices of trades ordered by ``order_col``."""
    return [
        F.min_by("price", order_col).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order_col).alias("close_price"),
    ]


def ohlc_rollup_aggregates(order_col: str) -> list[Column]:
    """Return aggregate expressions that roll up the OHLC prices of candles ordered by ``order_col``."""
    return [
        F.min_by("open_price", order_col).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", order_col).alias("close_price"),
    ]


def build_multi_interval_candles(
    trades: DataFrame, widths_minutes: Sequence[int] = CHART_WIDTHS_MINUTES
) -> DataFrame:
    """Build candles with ``vwap`` at several intervals by aggregating trades once and rolling up the result."""
    base_candles = candles(
        trades.filter(_is_valid_trade()), math.gcd(*widths_minutes) * MINUTE
    )
    bucket = floor_to("start", F.col("width_minutes").cast("bigint") * MINUTE)
    return (
        base_candles.withColumn("width_minutes", F.explode(F.lit(list(widths_minutes))))
        .groupBy("symbol", "width_minutes", bucket.alias("bucket_start"))
        .agg(
            *ohlc_rollup_aggregates("start"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("n_trades").alias("n_trades"),
            (F.sum("turnover") / F.sum("total_volume")).alias("vwap"),
        )
        .withColumn("bucket_start", from_millis("bucket_start"))
    )
