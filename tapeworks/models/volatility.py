"""Next-day volatility forecasts from a time-varying variance model shared by all symbols.

A day's variance is a weighted average of the symbol's exponentially decayed squared returns and its long-run
variance, which starts from a market-wide prior. The less a symbol has traded, the more weight the long-run variance
and the prior get. Returns are assumed to follow Student's t, and squared returns are weighted according to that
likelihood (Harvey, 2013), which makes the forecast robust to bad prints. The decay and shrinkage parameters are
fitted jointly across all symbols.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.analytics.series import intraday_log_returns
from tapeworks.functions.times import DAY, MINUTE
from tapeworks.sources.workspace import materialize

# Degrees of freedom of the Student's t distribution, and the median of its square.
_DEGREES, _MEDIAN_SQUARE = 4, 0.5486
# Weight of the market prior, as an equivalent number of the symbol's own returns.
_PRIOR_WEIGHT = 3
# Search grid: daily decay factors, and weights of the long-run variance as an equivalent number of recent returns.
_DECAYS = (0.01, 0.05, 0.2, 0.5, 0.8, 0.95)
_SHRINKAGE_WEIGHTS = (1.0, 3.0, 10.0, 30.0, 100.0, 1_000.0, 100_000.0)
_STATE_FIELDS = (
    "recent",
    "recent_n",
    "total",
    "total_n",
    "loss",
    "fit_loss",
    "last_forecast",
    "last_level",
)


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5)


def _estimate_priors(trades: DataFrame, returns: DataFrame) -> DataFrame:
    """Estimate each symbol's priors: squared-return ``scale``, shrunk towards the market, and market ``steps`` per day."""
    train_by_symbol = returns.filter(
        ~F.col("held_out") & (F.col("square") > 0)
    ).groupBy("symbol")
    symbol_stats = materialize(
        train_by_symbol.agg(
            _median(F.log("square")).alias("typical"),
            F.count("*").alias("n"),
            F.count_distinct("trade_date").alias("dates"),
        )
    )
    market_median, steps = symbol_stats.select(
        _median("typical"), _median(F.col("n") / F.col("dates"))
    ).first()
    market_prior = F.lit(market_median).cast("double")
    n = F.zeroifnull("n")
    log_median = (
        n * F.coalesce("typical", market_prior) + _PRIOR_WEIGHT * market_prior
    ) / (n + _PRIOR_WEIGHT)
    symbols = trades.groupBy("symbol").agg(
        F.max("trade_ts").cast("date").alias("last_date")
    )
    return symbols.join(symbol_stats, "symbol", "left").select(
        "symbol",
        "last_date",
        (F.exp(log_median) / _MEDIAN_SQUARE).alias("scale"),
        F.lit(steps or 1.0).alias("steps"),
    )


def _aggregate_daily_returns(returns: DataFrame, priors: DataFrame) -> DataFrame:
    """Sum squared returns per symbol and day: raw, t-weighted, and decayed to the end of the day."""
    weighted = (
        F.col("square") * (_DEGREES + 1) / (_DEGREES + F.col("square") / F.col("scale"))
    )
    age = 1 - F.pmod("start", F.lit(DAY)) / DAY
    decayed_sums = (
        F.struct(
            F.sum(decay**age * weighted).alias("total"), F.sum(decay**age).alias("n")
        )
        for decay in _DECAYS
    )
    return (
        returns.join(priors, "symbol")
        .groupBy("symbol", "trade_date", "held_out")
        .agg(
            F.count("*").alias("n"),
            F.sum("square").alias("realized"),
            F.sum(weighted).alias("total"),
            F.array(*decayed_sums).alias("discounted"),
        )
    )


def _long_run_variance(state: Column) -> Column:
    return (state["total"] + _PRIOR_WEIGHT * F.col("scale")) / (
        state["total_n"] + _PRIOR_WEIGHT
    )


def _forecast_variance(state: Column) -> Column:
    return (state["recent"] + F.col("anchor") * _long_run_variance(state)) / (
        state["recent_n"] + F.col("anchor")
    )


def _update_state(state: Column, day: Column) -> Column:
    """Accumulate the day's forecast loss, then update the state with its returns.

    ``fit_loss`` lags ``loss`` by one day, so it excludes the held-out last day.
    """
    variance = _forecast_variance(state)
    decayed_sums = day["discounted"][F.col("choice")]
    fields = (
        state["recent"] * F.col("decay") + decayed_sums["total"],
        state["recent_n"] * F.col("decay") + decayed_sums["n"],
        state["total"] + day["total"],
        state["total_n"] + day["n"],
        state["loss"] + day["n"] * F.log(variance) + day["total"] / variance,
        state["loss"],
        variance,
        _long_run_variance(state),
    )
    return F.struct(*(field.alias(name) for field, name in zip(fields, _STATE_FIELDS)))


def forecast(trades: DataFrame, interval_ms: int = 5 * MINUTE) -> DataFrame:
    """Forecast each symbol's realised volatility for its next trading day, excluding overnight returns.

    Each symbol's last day with returns is held out from the fit. The ``held_out`` columns give that day's forecast,
    constant-variance baseline and realised volatility. Forecasts are null only if no symbol has a return to train on.
    """
    returns = intraday_log_returns(trades, interval_ms).dropna(subset="log_return")
    returns = materialize(
        returns.select(
            "symbol", "trade_date", "start", (F.col("log_return") ** 2).alias("square")
        )
    )
    returns = returns.join(
        returns.groupBy("symbol").agg(F.max("trade_date").alias("last")), "symbol"
    )
    returns = returns.withColumn("held_out", F.col("trade_date") == F.col("last"))
    priors = materialize(_estimate_priors(trades, returns))
    daily = materialize(_aggregate_daily_returns(returns, priors))

    history = F.sort_array(
        F.collect_list(F.struct("trade_date", "n", "realized", "total", "discounted"))
    )
    series = priors.join(
        daily.groupBy("symbol").agg(history.alias("days")), "symbol", "left"
    )
    grid = series.select(
        "*", F.posexplode(F.lit(list(_DECAYS))).alias("choice", "decay")
    )
    initial_state = F.struct(*(F.lit(0.0).alias(name) for name in _STATE_FIELDS))
    runs = grid.withColumn("anchor", F.explode(F.lit(list(_SHRINKAGE_WEIGHTS))))
    runs = runs.withColumn(
        "state",
        F.aggregate(F.coalesce("days", F.array()), initial_state, _update_state),
    )
    losses = runs.groupBy("decay", "anchor").agg(F.sum("state.fit_loss").alias("loss"))
    best_decay, best_shrinkage, _ = losses.orderBy(
        "loss", "decay", "anchor"
    ).first() or (None, None, None)
    # Weighted squared returns are biased low, so rescale by the median daily ratio of raw to weighted sums.
    ratio = (
        daily.filter(~F.col("held_out"))
        .select(_median(F.try_divide("realized", "total")))
        .first()[0]
        or 1.0
    )

    state = F.col("state")
    held_out = F.try_element_at("days", F.lit(-1))
    returns_per_day = (state["total_n"] + F.col("steps")) / (
        F.zeroifnull(F.array_size("days")) + 1
    )
    return runs.filter(
        (F.col("decay") == best_decay) & (F.col("anchor") == best_shrinkage)
    ).select(
        "symbol",
        "last_date",
        state["total_n"].cast("long").alias("n_returns"),
        "decay",
        "anchor",
        F.sqrt(ratio * returns_per_day * _long_run_variance(state)).alias(
            "long_run_volatility"
        ),
        F.sqrt(ratio * returns_per_day * _forecast_variance(state)).alias(
            "forecast_volatility"
        ),
        held_out["trade_date"].alias("held_out_date"),
        F.sqrt(ratio * held_out["n"] * state["last_forecast"]).alias(
            "held_out_forecast"
        ),
        F.sqrt(ratio * held_out["n"] * state["last_level"]).alias("held_out_constant"),
        F.sqrt(held_out["realized"]).alias("held_out_realized"),
    )
