"""Anomaly scores for each trade's price, size, delay and condition codes, relative to its symbol.

Each component is on a z-score scale. Baselines use medians and quantile ranges, so they are robust to the
outliers being detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.numbers import is_positive
from tapeworks.functions.times import HOUR, SECOND, floor_to, to_millis
from tapeworks.operators.trades import ARRIVAL_ORDER, READABLE_NAMES, deduplicate_ticks
from tapeworks.plans.joins import broadcast_if_small
from tapeworks.sources.workspace import materialize

# Minimum spread on each log scale, so that noise in a low-variance symbol does not cause false positives.
_MIN_SPREAD = {"price": 0.002, "size": 0.5, "delay": 0.5}
# Distance between the 10% and 90% quantiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_QUANTILE_ACCURACY = 500
_NEARBY_HOURS = 2


def _with_measures(trades: DataFrame) -> DataFrame:
    """Add log-scaled price (relative to a reference price), volume and delay; null where the input is invalid."""
    price = F.when(is_positive("price"), F.col("price"))
    hourly = trades.groupBy("symbol", "hour").agg(
        F.percentile_approx(price, 0.5, _QUANTILE_ACCURACY).alias("median"),
        F.count(price).alias("n"),
    )
    # One bad print can be the median of an hour with few trades, so the reference price is a weighted median of
    # hourly medians. The current hour is weighted by its trade count and each neighbouring hour has weight 1.
    # The current hour's weight is capped at a majority, beyond which the result cannot change.
    window = (
        Window.partitionBy("symbol")
        .orderBy("hour")
        .rowsBetween(-_NEARBY_HOURS, _NEARBY_HOURS)
    )
    median_copies = F.array_repeat(
        "median", F.least(F.col("n") - 1, F.lit(2 * _NEARBY_HOURS)).cast("int")
    )
    weighted = hourly.withColumn(
        "votes",
        F.sort_array(F.concat(F.collect_list("median").over(window), median_copies)),
    )
    reference = weighted.select(
        "symbol",
        "hour",
        F.get("votes", F.shiftright(F.array_size("votes"), 1)).alias("going"),
    )
    return trades.join(materialize(reference), ["symbol", "hour"]).withColumns(
        {
            "price_measure": F.log(price / F.col("going")),
            "size_measure": F.when(is_positive("volume"), F.log("volume")),
            "delay_measure": F.signum("delay") * F.log1p(F.abs("delay") / SECOND),
        }
    )


def _compute_baselines(measures: DataFrame) -> DataFrame:
    deciles = (
        F.percentile_approx(
            f"{name}_measure", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
        ).alias(f"{name}_norm")
        for name in _MIN_SPREAD
    )
    return measures.groupBy("symbol").agg(*deciles)


def _code_scores(trades: DataFrame) -> DataFrame:
    """Score each condition code list by its rarity within a symbol.

    The score is the z at which the normal density, relative to its peak, equals the list's frequency relative to
    the most common list.
    """
    counts = trades.groupBy("symbol", "codes").agg(F.count("*").alias("n"))
    max_counts = counts.groupBy("symbol").agg(F.max("n").alias("most"))
    score = F.sqrt(2 * F.log(F.col("most") / F.col("n")))
    return counts.join(max_counts, "symbol").select(
        "symbol", "codes", score.alias("code_score")
    )


def _standard_score(name: str) -> Column:
    p10, median, p90 = (F.col(f"{name}_norm")[i] for i in range(3))
    spread = F.greatest(
        (p90 - p10) / _NORMAL_INTERDECILE_RANGE, F.lit(_MIN_SPREAD[name])
    )
    return F.abs(F.col(f"{name}_measure") - median) / spread


def score(ticks: DataFrame) -> DataFrame:
    """Return each distinct trade's four component scores, their Euclidean norm ``anomaly_score`` and ``main_cause``.

    Scores are unbounded. A price or volume that is not a positive number gets a null score, flags the trade as
    ``unmeasurable`` and is reported as its main cause.
    """
    received_ms = to_millis("received_at")
    trades = materialize(
        deduplicate_ticks(
            ticks,
            *READABLE_NAMES,
            floor_to(received_ms, HOUR).alias("hour"),
            (received_ms - F.col("t").cast("double")).alias("delay"),
            F.xxhash64(F.array_size("c"), "c").alias("codes"),
        ).withColumnsRenamed(READABLE_NAMES)
    )
    measures = _with_measures(trades)
    scores = {name: F.col(f"{name}_score") for name in (*_MIN_SPREAD, "code")}
    top_score = F.greatest(
        *(
            F.struct(col.alias("score"), F.lit(name).alias("name"))
            for name, col in scores.items()
        )
    )
    missing_component = F.coalesce(
        *(F.when(col.isNull(), name) for name, col in scores.items())
    )
    return (
        measures.join(
            broadcast_if_small(materialize(_compute_baselines(measures))), "symbol"
        )
        .join(
            broadcast_if_small(materialize(_code_scores(trades))), ["symbol", "codes"]
        )
        .withColumns({f"{name}_score": _standard_score(name) for name in _MIN_SPREAD})
        .select(
            *ARRIVAL_ORDER,
            *READABLE_NAMES.values(),
            *scores.values(),
            F.sqrt(sum(F.zeroifnull(col * col) for col in scores.values())).alias(
                "anomaly_score"
            ),
            missing_component.isNotNull().alias("unmeasurable"),
            F.coalesce(missing_component, top_score["name"]).alias("main_cause"),
        )
    )
