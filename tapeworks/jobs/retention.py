"""Retention: roll up expired trades into hourly summaries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.analytics.series import interval_start
from tapeworks.functions.numbers import positive_or_zero
from tapeworks.functions.times import HOUR, from_millis
from tapeworks.schemas import TRADE_KEY
from tapeworks.sources.keyed_table import KeyedTable, TableSpec
from tapeworks.sources.trade_table import TradeTable
from tapeworks.sources.workspace import cached

# Late-arriving trades expire in a later run, so each hour has one partial aggregate per run that expired its trades.
SUMMARY_PARTS = TableSpec(
    columns="symbol string, start_ts timestamp_ntz, expiry bigint, n_trades bigint, last_ts timestamp_ntz, "
    "last_price float, total_volume double",
    key=("symbol", "start_ts", "expiry"),
    time="start_ts",
)
EXPIRED_KEYS = TableSpec(
    "symbol string, trade_ts timestamp_ntz, expiry bigint",
    key=(*TRADE_KEY, "expiry"),
    time="trade_ts",
)


def _summary_parts_table(table: TradeTable) -> KeyedTable:
    return KeyedTable(table.spark, table.ref.sibling("hourly"), SUMMARY_PARTS).create()


def _expired_keys_table(table: TradeTable) -> KeyedTable:
    return KeyedTable(table.spark, table.ref.sibling("expired"), EXPIRED_KEYS).create()


def exclude_expired_keys(trades: DataFrame, table: TradeTable) -> DataFrame:
    """Filter out trades whose keys have expired from the table and are already counted in its summaries."""
    if not (generations := table.generations()):
        return trades
    expired_keys = _expired_keys_table(table)
    return trades.join(
        expired_keys.writes(
            expired_keys.near(trades) & F.col("expiry").isin(generations)
        ),
        list(TRADE_KEY),
        "left_anti",
    )


def expire(table: TradeTable, cutoff: datetime) -> None:
    """Aggregate the trades before the cutoff by symbol and hour, then remove them from the table.

    Expired keys are retained, so a trade rewritten after expiry is not double-counted and its summary is unchanged.
    Keys and summaries are tagged with the generation that the removal starts, and take effect only once it commits.
    All tables therefore change atomically, and a failure at any point neither loses nor duplicates data.
    """
    generation = table.create().begin_rewrite()
    expiring = exclude_expired_keys(table.read(table.before(cutoff, generation)), table)
    with cached(expiring.withColumn("expiry", F.lit(generation))) as expiring:
        summaries = expiring.groupBy(
            "symbol", from_millis(interval_start(HOUR)).alias("start_ts"), "expiry"
        ).agg(
            F.count("*").alias("n_trades"),
            F.max("trade_ts").alias("last_ts"),
            F.max_by("price", "trade_ts").alias("last_price"),
            F.sum(positive_or_zero("volume")).alias("total_volume"),
        )
        _summary_parts_table(table).upsert(summaries)
        _expired_keys_table(table).upsert(expiring)
    table.expire(cutoff, generation)


def hourly_summaries(table: TradeTable) -> DataFrame:
    """Return one summary row per symbol and hour for all trades that have expired from the table."""
    partial_aggregates = _summary_parts_table(table).read(
        F.col("expiry").isin(table.generations())
    )
    return partial_aggregates.groupBy("symbol", "start_ts").agg(
        F.sum("n_trades").alias("n_trades"),
        F.max_by("last_price", "last_ts").alias("last_price"),
        F.sum("total_volume").alias("total_volume"),
    )


def read_all_tiers(table: TradeTable) -> DataFrame:
    """Return the full history: 'hourly' summaries of expired trades and a 'raw' row for each remaining trade."""
    raw = exclude_expired_keys(table.read(), table).select(
        F.lit("raw").alias("tier"),
        "symbol",
        F.col("trade_ts").alias("start_ts"),
        F.lit(1).alias("n_trades"),
        F.col("price").alias("last_price"),
        F.col("volume").cast("double").alias("total_volume"),
    )
    return raw.unionByName(hourly_summaries(table).withColumn("tier", F.lit("hourly")))
