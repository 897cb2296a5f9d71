"""Risk metrics: price spikes, realized volatility, maximum drawdown and market beta."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeworks.analytics.series import (
    hourly_returns,
    intraday_log_returns,
    filter_valid_prices,
    time_order,
)
from tapeworks.functions.numbers import differs_by_more_than
from tapeworks.functions.times import MINUTE, from_millis, to_millis
from tapeworks.plans.sliced import running_max


def detect_spikes(
    trades: DataFrame, half_window: int = 5, percent: float = 5, min_neighbours: int = 4
) -> DataFrame:
    """Return trades priced more than ``percent`` from the median of the ``half_window`` trades on either side."""

    def neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        offsets = [offset for offset in range(-half_window, half_window + 1) if offset]
        return {
            "around": F.array(
                *(F.lead("price", offset).over(window) for offset in offsets)
            )
        }

    n = F.col("n_neighbours")
    sorted_prices = F.col("ranked")
    middle_sum = F.get(sorted_prices, F.shiftright(n - 1, 1)).cast("double") + F.get(
        sorted_prices, F.shiftright(n, 1)
    )
    price = F.col("price")
    # The median lies between the min and max, so this cheap pre-filter avoids the sort for nearly all trades.
    may_be_spike = differs_by_more_than(
        price, F.array_min("around"), percent
    ) | differs_by_more_than(price, F.array_max("around"), percent)
    return (
        time_order()
        .neighbours(filter_valid_prices(trades), half_window, neighbour_prices)
        .filter(may_be_spike)
        .withColumn("ranked", F.sort_array(F.array_compact("around")))
        .withColumn("n_neighbours", F.array_size(sorted_prices))
        .select(
            "symbol",
            "trade_ts",
            "price",
            (middle_sum / 2).alias("median_price"),
            "n_neighbours",
        )
        .filter(
            (n >= min_neighbours)
            & differs_by_more_than(price, F.col("median_price"), percent)
        )
    )


def realized_volatility(trades: DataFrame, interval_ms: int = 5 * MINUTE) -> DataFrame:
    """Compute the square root of the sum of squared close-to-close log returns, per symbol and day."""
    daily_groups = intraday_log_returns(trades, interval_ms).groupBy(
        "symbol", "trade_date"
    )
    return daily_groups.agg(
        F.count("log_return").alias("n_returns"),
        F.sqrt(F.sum(F.col("log_return") ** 2)).alias("volatility"),
    )


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Return each symbol's largest peak-to-trough decline. Tied peaks or drawdowns resolve to the earliest."""
    prices = filter_valid_prices(trades).withColumn("earliness", -to_millis("trade_ts"))
    with_peak = time_order().running(
        prices, peak=running_max(F.struct("price", "earliness"))
    )
    drawdown = (1 - F.col("price").cast("double") / F.col("peak.price")).alias(
        "drawdown"
    )
    troughs = with_peak.groupBy("symbol").agg(
        F.max(F.struct(drawdown, "earliness", "price", "peak")).alias("fall")
    )
    return troughs.select(
        "symbol",
        from_millis(-F.col("fall.peak.earliness")).alias("peak_ts"),
        F.col("fall.peak.price").alias("peak_price"),
        from_millis(-F.col("fall.earliness")).alias("trough_ts"),
        F.col("fall.price").alias("trough_price"),
        "fall.drawdown",
    )


def market_beta(trades: DataFrame, min_hours: int = 5) -> DataFrame:
    """Fit an OLS regression of each symbol's hourly return on the mean return of all other symbols."""
    change = F.col("change")

    # Sum the other symbols' returns directly. Subtracting a symbol's own return from the total would introduce
    # floating-point error that could make a constant market return appear to vary.
    def sum_preceding(sort_order: Column) -> Column:
        preceding_window = (
            Window.partitionBy("start")
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(change).over(preceding_window), F.lit(0.0))

    n_others = F.count("*").over(Window.partitionBy("start")) - 1
    market_return = F.try_divide(
        sum_preceding(F.asc("symbol")) + sum_preceding(F.desc("symbol")), n_others
    )
    has_market_variance = F.min("market") < F.max("market")
    return (
        hourly_returns(trades)
        .withColumn("market", market_return)
        .filter(F.col("market").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_hours"),
            F.when(has_market_variance, F.regr_slope(change, "market")).alias("beta"),
            F.when(has_market_variance, F.regr_intercept(change, "market")).alias(
                "alpha"
            ),
        )
        .filter(F.col("n_hours") >= min_hours)
    )
