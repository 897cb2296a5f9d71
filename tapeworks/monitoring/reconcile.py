"""Trade reconciliation between the feed, the topic and the trade table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.operators import envelopes, frames, records, trades


def compare_topic_with_table(
    topic_records: DataFrame, stored_trades: DataFrame
) -> DataFrame:
    """Count equal, differing and unmatched keys between a topic replay and the table, per symbol and day."""
    topic_values = F.col("new")
    table_values = F.col("old")
    return (
        trades.join_new_and_old(
            records.last_writes(records.decode_trades(topic_records, "msg_timestamp")),
            stored_trades,
            "full",
        )
        .groupBy("symbol", F.col("trade_ts").cast("date").alias("trade_date"))
        .agg(
            F.count_if(topic_values == table_values).alias("n_equal"),
            F.count_if(topic_values != table_values).alias("n_different"),
            F.count_if(table_values.isNull()).alias("n_topic_only"),
            F.count_if(topic_values.isNull()).alias("n_table_only"),
        )
    )


def compare_feed_with_topic(
    feed_frames: DataFrame, topic_records: DataFrame
) -> DataFrame:
    """Count matched, unpublished and extra trades per symbol. Matching ignores condition codes."""
    match_key = ("s", "t", "p", "v")
    received = envelopes.explode_trades(frames.parse_valid_frames(feed_frames)).select(
        *match_key, F.lit(True).alias("in_feed")
    )
    published = records.decode_trades(
        records.deduplicate_payloads(topic_records)
    ).select(*match_key, F.lit(False))
    n_feed = F.col("n_feed")
    n_topic = F.col("n_topic")
    n_matched = F.least(n_feed, n_topic)
    return (
        received.union(published)
        .groupBy(*match_key)
        .agg(
            F.count_if("in_feed").alias("n_feed"),
            F.count_if(~F.col("in_feed")).alias("n_topic"),
        )
        .groupBy(F.col("s").alias("symbol"))
        .agg(
            F.sum(n_feed).alias("n_feed"),
            F.sum(n_topic).alias("n_topic"),
            F.sum(n_matched).alias("n_matched"),
            F.sum(n_feed - n_matched).alias("n_unpublished"),
            F.sum(n_topic - n_matched).alias("n_extra"),
        )
    )
