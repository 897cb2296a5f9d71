"""Monitoring queries over the landed tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.monitoring import reconcile, topic, trades
from tapeworks.sources.landed import (
    FEED_FRAMES,
    OFFSET_COMMITS,
    PARSED_ENVELOPES,
    RAW_TICKS,
    STORED_TRADES,
    TOPIC_RECORDS,
    WATCHLIST,
)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges that consumers silently skip."""
    return topic.find_offset_gaps(TOPIC_RECORDS.load(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput, peak rate and skew across partitions."""
    return topic.compute_partition_load(TOPIC_RECORDS.load(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and partition."""
    return topic.compute_consumer_lag(
        TOPIC_RECORDS.load(spark, data_dir), OFFSET_COMMITS.load(spark, data_dir)
    )


def condition_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each condition code per symbol."""
    return trades.compute_code_usage(RAW_TICKS.load(spark, data_dir))


def trade_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per symbol with an implausible price, volume or timestamp, or no condition codes."""
    return trades.profile_data_quality(RAW_TICKS.load(spark, data_dir))


def upsert_volume_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade count and volume overwritten by upserts, per symbol and day."""
    return trades.compute_overwritten_volume(RAW_TICKS.load(spark, data_dir))


def out_of_order_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade lateness per symbol, showing what a watermark would drop."""
    return trades.compute_lateness(RAW_TICKS.load(spark, data_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delay from trade time to arrival, per symbol."""
    return trades.estimate_delay_quantiles(RAW_TICKS.load(spark, data_dir))


def approx_table_rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trade table's row count per symbol before loading it."""
    return trades.estimate_distinct_keys(RAW_TICKS.load(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per symbol, flagging missing or stale trades and symbols not on the watchlist."""
    return trades.compute_watchlist_coverage(
        WATCHLIST.load(spark, data_dir), STORED_TRADES.load(spark, data_dir)
    )


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the trade table, per symbol and day."""
    return reconcile.compare_topic_with_table(
        TOPIC_RECORDS.load(spark, data_dir), STORED_TRADES.load(spark, data_dir)
    )


def reconcile_feed_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the topic, counting unpublished and extra trades per symbol."""
    return reconcile.compare_feed_with_topic(
        FEED_FRAMES.load(spark, data_dir), TOPIC_RECORDS.load(spark, data_dir)
    )
