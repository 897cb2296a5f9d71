"""Running, moving and exponential averages of prices."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeworks.analytics.series import (
    close_prices,
    interval_start,
    filter_valid_prices_and_volumes,
    trade_date,
)
from tapeworks.functions.times import DAY, HOUR, MINUTE, floor_to, from_millis
from tapeworks.plans.sliced import TIME_SLICE, SlicedOrder, running_sum

# Standard fast and slow EMA periods. A period of n has a smoothing factor of 2 / (n + 1).
EMA_PERIODS = {"ema_fast": 12, "ema_slow": 26}
# Short enough that decay ** -n does not overflow a double for any period >= 2.
_EMA_SLICE_MS = 8 * HOUR


def running_vwap(trades: DataFrame) -> DataFrame:
    """Return each trade with the day's cumulative volume and volume-weighted average price (VWAP)."""
    intraday_order = SlicedOrder(
        ["symbol", "trade_date"], ["trade_ts"], interval_start(TIME_SLICE)
    )
    running_totals = intraday_order.running(
        filter_valid_prices_and_volumes(trades).select("*", trade_date()),
        day_volume=running_sum("volume"),
        turnover=running_sum(F.col("price") * F.col("volume")),
    )
    vwap = F.col("turnover") / F.col("day_volume")
    return running_totals.select(
        "symbol", "trade_ts", "price", "day_volume", vwap.alias("vwap")
    )


def bollinger_bands(
    trades: DataFrame, period: int = 20, n_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average of the last ``period`` minute closes, with bands at +/- ``n_stddevs`` std devs."""

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - period, 0)
        has_full_window = F.lag("start", period - 1).over(window).isNotNull()
        return {
            "moving_average": F.when(
                has_full_window, F.avg("close_price").over(rolling_window)
            ),
            "spread": F.stddev_pop("close_price").over(rolling_window) * n_stddevs,
        }

    minute_order = SlicedOrder(["symbol"], ["start"], floor_to("start", DAY))
    return minute_order.neighbours(
        close_prices(trades, MINUTE), period - 1, rolling_stats
    ).select(
        "symbol",
        from_millis("start").alias("minute_start"),
        "close_price",
        "moving_average",
        (F.col("moving_average") + F.col("spread")).alias("upper_band"),
        (F.col("moving_average") - F.col("spread")).alias("lower_band"),
    )


def exponential_moving_averages(
    trades: DataFrame, periods: Mapping[str, int] = EMA_PERIODS
) -> DataFrame:
    """Compute EMAs of minute closes over each symbol's full history, seeded with its first close.

    The recurrence is linear: after n closes in a time slice, the EMA is ``decay ** n`` times the slice's initial
    EMA, plus a term that depends only on that slice. Slices can therefore be processed in parallel, with only
    one sequential step per slice.
    """
    if min(periods.values()) < 2:
        raise ValueError("a period must be at least 2")
    decays = {name: 1 - 2 / (period + 1) for name, period in periods.items()}
    slice_window = (
        Window.partitionBy("symbol", "slice")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n = F.col("n")

    def partial_ema(decay: float) -> Column:
        return (
            F.sum(F.col("close_price") * F.pow(decay, -n)).over(slice_window)
            * F.pow(decay, n)
            * (1 - decay)
        )

    partial_emas = (
        close_prices(trades, MINUTE)
        .withColumn("slice", floor_to("start", _EMA_SLICE_MS))
        .withColumn("n", F.row_number().over(slice_window))
        .withColumns({name: partial_ema(decay) for name, decay in decays.items()})
    )
    joined = partial_emas.join(
        _initial_emas_per_slice(partial_emas, decays), ["symbol", "slice"]
    )
    is_first_close = (F.col("slice_no") == 0) & (n == 1)
    ema_columns = [
        F.when(is_first_close, F.col("close_price").cast("double"))
        .otherwise(F.col(f"entering_{name}") * F.pow(decay, n) + F.col(name))
        .alias(name)
        for name, decay in decays.items()
    ]
    return joined.select(
        "symbol",
        from_millis("start").alias("minute_start"),
        "close_price",
        *ema_columns,
    )


def _initial_emas_per_slice(
    partial_emas: DataFrame, decays: Mapping[str, float]
) -> DataFrame:
    """Compute the initial value of each EMA for every symbol and time slice."""
    slices = partial_emas.groupBy("symbol", "slice").agg(
        F.max("n").alias("length"),
        F.min_by("close_price", "n").cast("double").alias("first_close"),
        *(F.max_by(name, "n").alias(name) for name in decays),
    )
    steps = F.sort_array(
        F.collect_list(F.struct("slice", "length", "first_close", *decays))
    )

    def initial_emas(name: str, decay: float) -> Column:
        def append_next_ema(acc: Column, step: Column) -> Column:
            return F.concat(
                acc,
                F.array(
                    F.element_at(acc, -1) * F.pow(decay, step["length"]) + step[name]
                ),
            )

        emas = F.aggregate(
            "steps", F.array(F.col("steps")[0]["first_close"]), append_next_ema
        )
        return F.slice(emas, 1, F.array_size("steps")).alias(f"entering_{name}")

    entries = F.arrays_zip(
        F.col("steps.slice").alias("slice"),
        *(initial_emas(*item) for item in decays.items()),
    )
    return (
        slices.groupBy("symbol")
        .agg(steps.alias("steps"))
        .select("symbol", F.posexplode(entries).alias("slice_no", "entry"))
        .select("symbol", "slice_no", "entry.*")
    )
