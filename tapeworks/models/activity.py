"""Hourly trade count forecasts per symbol, for ingest capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trades are bursty, so a few days are less informative than their counts suggest. The weekday and weekend
# factors are shrunk towards 1; the observed effect gets half weight after this many days of that type.
_HALF_WEIGHT_DAYS = 14
# Sparse profiles spread up to this share of each hour to each adjacent hour. The share halves at this many trades.
_MAX_SMOOTHING = 0.15
_TRADES_FOR_HALF_SMOOTHING = 3_000


def _is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def _hourly_counts(trades: DataFrame, start_date: date, end_date: date) -> DataFrame:
    start, end = (
        F.lit(day.isoformat()).cast("timestamp_ntz") for day in (start_date, end_date)
    )
    by_hour = trades.filter(
        (F.col("trade_ts") >= start) & (F.col("trade_ts") < end)
    ).groupBy(
        "symbol",
        F.col("trade_ts").cast("date").alias("day"),
        F.hour("trade_ts").alias("hour"),
    )
    return by_hour.agg(F.count("*").alias("n"))


def fit_seasonality(trades: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate each symbol's mean trade count by hour of day, and its weekday and weekend factors."""
    days = [start_date + timedelta(i) for i in range((end_date - start_date).days)]
    n_weekend_days = sum(day.weekday() >= 5 for day in days)

    def count_trades_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    def estimate_factor(is_day_type: Column, n_days: int) -> Column:
        equivalent_days = count_trades_if(is_day_type) / F.sum("n") * len(days)
        return (equivalent_days + _HALF_WEIGHT_DAYS) / (n_days + _HALF_WEIGHT_DAYS)

    return (
        _hourly_counts(trades, start_date, end_date)
        .groupBy("symbol")
        .agg(
            F.array(
                *(
                    count_trades_if(F.col("hour") == hour) / len(days)
                    for hour in range(24)
                )
            ).alias("profile"),
            estimate_factor(
                ~_is_weekend(F.col("day")), len(days) - n_weekend_days
            ).alias("weekday_factor"),
            estimate_factor(_is_weekend(F.col("day")), n_weekend_days).alias(
                "weekend_factor"
            ),
            (_MAX_SMOOTHING / (1 + F.sum("n") / _TRADES_FOR_HALF_SMOOTHING)).alias(
                "smoothing"
            ),
        )
    )


def forecast(
    trades: DataFrame, train_from: date, forecast_from: date, days: int
) -> DataFrame:
    """Forecast trade counts per symbol and hour, alongside the actuals and an hour-of-day mean baseline."""
    day = F.col("day")
    hour = F.col("hour")
    smoothing = F.col("smoothing")
    prev_hour, baseline, next_hour = (
        F.get("profile", (hour + shift) % 24) for shift in (23, 0, 1)
    )
    factor = F.when(_is_weekend(day), F.col("weekend_factor")).otherwise(
        F.col("weekday_factor")
    )
    first_day, last_day = (
        F.lit((forecast_from + timedelta(i)).isoformat()).cast("date")
        for i in (0, days - 1)
    )
    return (
        fit_seasonality(trades, train_from, forecast_from)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(
            _hourly_counts(trades, forecast_from, forecast_from + timedelta(days)),
            ["symbol", "day", "hour"],
            "left",
        )
        .select(
            "symbol",
            (day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)).alias(
                "hour_start"
            ),
            F.coalesce("n", F.lit(0)).alias("actual_trades"),
            baseline.alias("baseline_trades"),
            (
                factor
                * ((1 - 2 * smoothing) * baseline + smoothing * (prev_hour + next_hour))
            ).alias("predicted_trades"),
        )
    )
