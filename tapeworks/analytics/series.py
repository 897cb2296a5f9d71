"""Price series helpers shared by the analytics modules.

All analytics expect keyed trades, at most one per symbol and millisecond. A symbol's time slice therefore has a
bounded row count regardless of data skew, which makes it a safe unit of work for one task. Windows partitioned by
symbol alone see only a few rows per slice, so they scale with the time span rather than the number of trades.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.numbers import is_positive
from tapeworks.functions.times import HOUR, floor_to, to_millis, utc_date
from tapeworks.plans.sliced import TIME_SLICE, SlicedOrder


def filter_valid_prices(trades: DataFrame) -> DataFrame:
    """Return ``symbol``, ``trade_ts`` and ``price`` for trades with a finite, positive price."""
    return trades.filter(is_positive("price")).select("symbol", "trade_ts", "price")


def filter_valid_prices_and_volumes(trades: DataFrame) -> DataFrame:
    """Like ``filter_valid_prices``, but also require a finite, positive ``volume`` and return it as a double."""
    valid_trades = trades.filter(is_positive("price") & is_positive("volume"))
    return valid_trades.select(
        "symbol", "trade_ts", "price", F.col("volume").cast("double")
    )


def interval_start(interval_ms: int) -> Column:
    """Return the start of the interval containing each trade, in epoch milliseconds."""
    return floor_to(to_millis("trade_ts"), interval_ms)


def trade_date() -> Column:
    return F.col("trade_ts").cast("date").alias("trade_date")


def time_order() -> SlicedOrder:
    """Return an ordering of each symbol's trades by timestamp, partitioned into bounded time slices."""
    return SlicedOrder(["symbol"], ["trade_ts"], interval_start(TIME_SLICE))


def relative_change(price: Column, base: Column) -> Column:
    return price.cast("double") / base.cast("double") - 1


def close_prices(trades: DataFrame, interval_ms: int) -> DataFrame:
    """Return the last price as ``close_price`` for each symbol and interval ``start`` with at least one trade."""
    intervals = filter_valid_prices(trades).groupBy(
        "symbol", interval_start(interval_ms).alias("start")
    )
    return intervals.agg(F.max_by("price", "trade_ts").alias("close_price"))


def intraday_log_returns(trades: DataFrame, interval_ms: int) -> DataFrame:
    """Return ``close_prices`` with ``trade_date`` and the ``log_return`` from the same day's previous close, if any."""
    close = F.col("close_price").cast("double")
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("start")
    closes = close_prices(trades, interval_ms).withColumn(
        "trade_date", utc_date("start")
    )
    return closes.withColumn("log_return", F.log(close / F.lag(close).over(day_window)))


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute each symbol's return (``change``) for the hour at ``start``, where the previous hour has a close."""
    symbol_window = Window.partitionBy("symbol").orderBy("start")
    change = relative_change(
        F.col("close_price"), F.lag("close_price").over(symbol_window)
    )
    is_consecutive = F.lag("start").over(symbol_window) == F.col("start") - HOUR
    returns = close_prices(trades, HOUR).select(
        "symbol", "start", F.when(is_consecutive, change).alias("change")
    )
    return returns.filter(F.col("change").isNotNull())
