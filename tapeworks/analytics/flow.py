"""Buy and sell order flow, inferred from prices because the feed does not include the trade side."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.analytics.series import interval_start, filter_valid_prices_and_volumes
from tapeworks.functions.times import HOUR, floor_to, from_millis
from tapeworks.plans.sliced import TIME_SLICE


def _is_uptick(price: Column, previous_price: Column) -> Column:
    """Return true for an uptick, false for a downtick, and null if the price is unchanged."""
    return F.when(price != previous_price, price > previous_price)


def _volume_if(condition: Column, volume_col: str) -> Column:
    return F.when(condition, F.col(volume_col)).otherwise(0.0)


def hourly_order_flow(trades: DataFrame) -> DataFrame:
    """Classify hourly volume by the tick rule: upticks are buys, downticks are sells, zero ticks keep the last side.

    Each time slice is classified independently, except for its opening run of equal prices. That run's side is then
    resolved using one summary row per slice.
    """
    slice_window = Window.partitionBy("slice", "symbol").orderBy("trade_ts")
    is_uptick = _is_uptick(F.col("price"), F.lag("price").over(slice_window))
    is_buy = F.col("is_buy")
    slices = (
        filter_valid_prices_and_volumes(trades)
        .withColumn("slice", interval_start(TIME_SLICE))
        .withColumn(
            "is_buy",
            F.last(is_uptick, True).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("symbol", "slice")
        .agg(
            F.sum(_volume_if(is_buy, "volume")).alias("bought"),
            F.sum(_volume_if(~is_buy, "volume")).alias("sold"),
            F.sum(_volume_if(is_buy.isNull(), "volume")).alias("opening_run"),
            F.min_by("price", "trade_ts").alias("open_price"),
            F.max_by("price", "trade_ts").alias("close_price"),
            F.max_by(is_buy, "trade_ts").alias("ends_buying"),
        )
    )

    symbol_window = Window.partitionBy("symbol").orderBy("slice")
    previous_side = F.last(F.coalesce("ends_buying", "opening_tick"), True).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slices.withColumn(
            "opening_tick",
            _is_uptick(F.col("open_price"), F.lag("close_price").over(symbol_window)),
        )
        .withColumn("is_buy", F.coalesce("opening_tick", previous_side))
        .groupBy("symbol", from_millis(floor_to("slice", HOUR)).alias("hour_start"))
        .agg(
            F.sum(F.col("bought") + _volume_if(is_buy, "opening_run")).alias(
                "buy_volume"
            ),
            F.sum(F.col("sold") + _volume_if(~is_buy, "opening_run")).alias(
                "sell_volume"
            ),
            F.sum(_volume_if(is_buy.isNull(), "opening_run")).alias("unknown_volume"),
        )
    )
