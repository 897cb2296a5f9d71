"""Validate the watchlist against the feed's symbol search. Symbols are always compared by exact match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.plans.joins import broadcast_if_small, cross_join_dimension
from tapeworks.plans.sliced import (
    SlicedOrder,
    running_max,
    running_sum,
    with_range_slices,
)
from tapeworks.sources.workspace import materialize

_LOOKUP_ORDER = ("looked_up_at", "lookup_id")


def get_watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Return each distinct non-null ``symbol`` with its watchlist entry count, ``n_entries``."""
    return (
        watchlist.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count("*").alias("n_entries"))
    )


def evaluate_lookups(lookups: DataFrame) -> DataFrame:
    """Compute ``is_valid``: whether a candidate matches the queried ``symbol``, or null if the lookup failed."""
    has_match = F.coalesce(
        F.array_contains("candidates.symbol", F.col("query_text")), F.lit(False)
    )
    return lookups.select(
        F.col("query_text").alias("symbol"),
        "session_id",
        *_LOOKUP_ORDER,
        F.when(F.col("candidates.symbol").isNotNull(), has_match).alias("is_valid"),
    )


def get_current_status(watchlist: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each watched symbol with its latest lookup, if any, and ``last_valid_at``."""
    latest_lookups = (
        evaluate_lookups(lookups)
        .groupBy("symbol")
        .agg(
            F.max(F.struct(*_LOOKUP_ORDER, "is_valid")).alias("latest"),
            F.max(F.when(F.col("is_valid"), F.col("looked_up_at"))).alias(
                "last_valid_at"
            ),
        )
    )
    return get_watched_symbols(watchlist).join(
        latest_lookups.select("symbol", "latest.*", "last_valid_at"), "symbol", "left"
    )


def subscribed(watchlist: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the watched symbols that are valid according to their latest lookup."""
    return get_current_status(watchlist, lookups).filter("is_valid").select("symbol")


def get_unsubscribed_symbols(watchlist: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the watched symbols whose current status is invalid or unknown, with the cause."""
    cause = (
        F.when(F.col("lookup_id").isNull(), "never_looked_up")
        .when(F.col("is_valid").isNull(), "lookup_failed")
        .otherwise("not_found")
    )
    unsubscribed = get_current_status(watchlist, lookups).filter("is_valid IS NOT TRUE")
    return unsubscribed.select(
        "symbol", cause.alias("cause"), "last_valid_at", "n_entries"
    )


def filter_subscribed(
    ticks: DataFrame, watchlist: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Filter batch or streaming ticks to the symbols subscribed at the time of this call."""
    symbols = materialize(
        subscribed(watchlist, lookups).withColumnRenamed("symbol", "s")
    )
    return ticks.join(broadcast_if_small(symbols), "s", "left_semi")


def build_subscribe_message(symbol: Column) -> Column:
    """Build the compact JSON subscribe message for a symbol."""
    return F.to_json(F.struct(F.lit("subscribe").alias("type"), symbol.alias("symbol")))


def get_session_subscriptions(watchlist: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return distinct (``session_id``, ``symbol``) pairs for watched symbols with a valid lookup in the session."""
    valid_lookups = (
        evaluate_lookups(lookups).filter("is_valid").select("session_id", "symbol")
    )
    return valid_lookups.join(
        get_watched_symbols(watchlist), "symbol", "left_semi"
    ).distinct()


def in_session_range(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that limits ``session_id`` to the min/max range of ``column`` in ``df``."""
    return F.col("session_id").between(*df.select(F.min(column), F.max(column)).first())


def with_session(ticks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the ``session_id`` last started at or before each tick's arrival (as-of join), dropping unmatched ticks.

    A session starts at its earliest lookup. Ties are broken by the highest ``session_id``.
    """
    session_starts = lookups.groupBy("session_id").agg(
        F.min("looked_up_at").alias("received_at")
    )
    start_events = session_starts.select(
        "received_at", F.struct("received_at", "session_id").alias("connect")
    )
    order_cols = ["received_at", "seq", "pos"]
    events = with_range_slices(
        ticks.unionByName(start_events, allowMissingColumns=True), order_cols
    )
    sessionized = SlicedOrder([], order_cols, F.col("slice")).running(
        events, current=running_max("connect")
    )
    sessionized = sessionized.filter(
        F.col("connect").isNull() & F.col("current").isNotNull()
    )
    return sessionized.select(*ticks.columns, "current.session_id")


def get_session_status(watchlist: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return ``is_valid`` for every session and watched symbol, with the subscribe ``message`` if valid."""
    session_symbols = cross_join_dimension(
        lookups.select("session_id").distinct(),
        get_watched_symbols(watchlist).select("symbol"),
    )
    lookup_results = (
        evaluate_lookups(lookups)
        .groupBy("session_id", "symbol")
        .agg(F.bool_or("is_valid").alias("is_valid"))
    )
    status = session_symbols.join(lookup_results, ["session_id", "symbol"], "left")
    return status.withColumn(
        "message", F.when(F.col("is_valid"), build_subscribe_message(F.col("symbol")))
    )


def get_status_periods(lookups: DataFrame) -> DataFrame:
    """Group each symbol's consecutive lookups with the same status into periods, ignoring failed lookups."""
    by_time = SlicedOrder(["symbol"], _LOOKUP_ORDER, F.col("slice"))
    lookup_results = (
        evaluate_lookups(lookups)
        .filter(F.col("is_valid").isNotNull())
        .drop("session_id")
    )
    lookup_results = with_range_slices(lookup_results, ["symbol", *_LOOKUP_ORDER])
    with_change_flags = by_time.neighbours(
        lookup_results,
        1,
        lambda window: {
            "opens": ~F.col("is_valid").eqNullSafe(F.lag("is_valid").over(window))
        },
    )
    periods = materialize(
        by_time.running(
            with_change_flags, period_no=running_sum(F.col("opens").cast("int"))
        )
        .groupBy("symbol", "period_no", "is_valid")
        .agg(F.min("looked_up_at").alias("valid_from"), F.count("*").alias("n_lookups"))
    )
    period_ends = periods.select(
        "symbol",
        (F.col("period_no") - 1).alias("period_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, ["symbol", "period_no"], "left").select(
        "symbol", "period_no", "is_valid", "valid_from", "valid_to", "n_lookups"
    )
