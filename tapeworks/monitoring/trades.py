"""Data quality, lateness and coverage metrics for ingested trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.numbers import is_positive, positive_or_zero
from tapeworks.functions.times import DAY, HOUR, MINUTE, to_millis, utc_date
from tapeworks.operators.symbols import get_watched_symbols
from tapeworks.operators.trades import ARRIVAL_ORDER, deduplicate_ticks, filter_storable
from tapeworks.plans.sliced import SlicedOrder, running_max, with_quantile_slices

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2 ** 15 buckets give a distinct count with a standard error of 0.6%.
SKETCH_BITS = 15


def _rename_symbol_column(ticks: DataFrame) -> DataFrame:
    return ticks.withColumnRenamed("s", "symbol")


def compute_code_usage(ticks: DataFrame) -> DataFrame:
    """Compute the count and share of each symbol's trades that have each condition code."""
    code_list_counts = (
        deduplicate_ticks(_rename_symbol_column(ticks), "symbol", "c")
        .groupBy("symbol", "c")
        .agg(F.count("*").alias("n"))
    )
    symbol_totals = code_list_counts.groupBy("symbol").agg(F.sum("n").alias("total"))
    return (
        code_list_counts.select(
            "symbol",
            "n",
            F.explode(F.array_compact(F.array_distinct("c"))).alias("condition_code"),
        )
        .groupBy("symbol", "condition_code")
        .agg(F.sum("n").alias("n_trades"))
        .join(symbol_totals, "symbol")
        .withColumn("trade_share", F.col("n_trades") / F.col("total"))
        .drop("total")
    )


def profile_data_quality(ticks: DataFrame) -> DataFrame:
    """Count the schema-valid trades that fail each data quality check, per symbol."""
    received_ms = to_millis("received_at")
    failure_conditions = {
        "n_bad_price": ~is_positive("p"),
        "n_bad_volume": ~is_positive("v"),
        "n_future": F.col("t") > received_ms + MINUTE,
        "n_old": F.col("t") < received_ms - DAY,
        "n_no_codes": F.array_max("c").isNull(),
    }
    return (
        _rename_symbol_column(ticks)
        .groupBy(
            *ARRIVAL_ORDER,
            "symbol",
            *(condition.alias(name) for name, condition in failure_conditions.items()),
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("symbol")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_trades"),
            *(F.count_if(name).alias(name) for name in failure_conditions),
        )
    )


def compute_overwritten_volume(ticks: DataFrame) -> DataFrame:
    """Compute the trade count and volume lost by keeping one trade per millisecond, per symbol and day."""
    writes = deduplicate_ticks(
        _rename_symbol_column(filter_storable(ticks)),
        "symbol",
        "t",
        positive_or_zero("v").alias("volume"),
    )
    latest_writes = writes.groupBy("t", "symbol").agg(
        F.count("*").alias("n_writes"),
        F.max_by("volume", F.struct(*ARRIVAL_ORDER)).alias("volume"),
    )
    volume = F.col("volume")
    is_latest = F.col("n_writes").isNotNull()
    # Lost volume is written minus retained. Subtract within power-of-two buckets to limit floating-point error.
    magnitude_buckets = (
        latest_writes.unionByName(writes.drop(*ARRIVAL_ORDER), allowMissingColumns=True)
        .groupBy("symbol", utc_date("t").alias("trade_date"), F.floor(F.log2(volume)))
        .agg(
            F.count_if(is_latest).alias("n_kept"),
            F.sum(F.col("n_writes") - 1).alias("n_lost"),
            F.sum(F.when(is_latest, volume)).alias("kept_volume"),
            F.sum(F.when(is_latest, -volume).otherwise(volume)).alias("lost_volume"),
            F.max("n_writes").alias("max_per_key"),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_kept", "n_lost", "kept_volume", "lost_volume")
    )
    return magnitude_buckets.groupBy("symbol", "trade_date").agg(
        *sum_exprs, F.max("max_per_key").alias("max_per_key")
    )


def compute_lateness(ticks: DataFrame) -> DataFrame:
    """Summarize how far trades lag the maximum event time seen so far in arrival order, per symbol."""
    sliced = with_quantile_slices(_rename_symbol_column(ticks), "seq")
    deduplicated = deduplicate_ticks(filter_storable(sliced), "symbol", "t", "slice")
    with_max_event_time = SlicedOrder(
        ["symbol"], ARRIVAL_ORDER, F.col("slice")
    ).running(deduplicated, newest=running_max("t"))
    lateness_ms = F.col("newest") - F.col("t")
    return with_max_event_time.groupBy("symbol").agg(
        F.count("*").alias("n_trades"),
        F.count_if(lateness_ms > 0).alias("n_late"),
        F.count_if(lateness_ms > MINUTE).alias("n_over_minute"),
        F.count_if(lateness_ms > HOUR).alias("n_over_hour"),
        F.max(lateness_ms).alias("max_late_ms"),
    )


def estimate_delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from trade time to arrival, per symbol."""
    probabilities = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    quantiles = F.percentile_approx(
        to_millis("received_at") - F.col("t"),
        [*probabilities.values()],
        QUANTILE_ACCURACY,
    )
    return (
        _rename_symbol_column(filter_storable(ticks))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def estimate_distinct_keys(ticks: DataFrame) -> DataFrame:
    """Estimate the number of distinct trade table keys per symbol using HyperLogLog."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("t", SKETCH_BITS))
    return (
        _rename_symbol_column(ticks)
        .groupBy("symbol")
        .agg(F.count("*").alias("n_rows"), estimate.alias("est_keys"))
    )


def compute_watchlist_coverage(
    watchlist: DataFrame, trades: DataFrame, stale_after_ms: int = DAY
) -> DataFrame:
    """Classify each watched or stored symbol as 'unwatched', 'silent', 'stale' or 'active'."""
    symbol_stats = trades.groupBy("symbol").agg(
        F.count("*").alias("n_trades"), F.max("trade_ts").alias("last_trade_ts")
    )
    max_trade_ms = trades.select(to_millis(F.max("trade_ts"))).scalar()
    coverage = (
        F.when(F.col("n_entries").isNull(), "unwatched")
        .when(F.col("n_trades").isNull(), "silent")
        .when(max_trade_ms - to_millis("last_trade_ts") > stale_after_ms, "stale")
        .otherwise("active")
    )
    return symbol_stats.join(get_watched_symbols(watchlist), "symbol", "full").select(
        "symbol",
        F.coalesce("n_trades", F.lit(0)).alias("n_trades"),
        "last_trade_ts",
        coverage.alias("coverage"),
    )
